"""Toxic texts found by boosted trees over a few dense features, with calibrated scores."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.sources.tables import materialize

WORDS = re.compile(r"[^\W\d_]+")
# Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch euer tu te toi ton ta tes vous votre vos ti tú usted ustedes".split()
)
NEAR = 5  # words between a listed word and a pronoun that counts as near
# Characters that stand for letters in words that are meant to escape a filter.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
DISGUISED = re.compile(r"[^\W\d_][^\s\w]*[\d@$!|*.\-_]+[^\s\w]*[^\W\d_]\w*")
FOLDS = 5
LISTED_WORDS = 5_000


def list_words(labelled: DataFrame) -> list[dict[str, float]]:
    """Word lists with the log odds of each word in toxic texts, learned from (text, toxic, fold).

    The last list draws on all rows; list i leaves out the rows of fold i, so that a row can be
    measured by words that were learned without it. Rare and weak words are not listed,
    and at most ``LISTED_WORDS`` are considered.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, toxic, fold in zip(*(c.to_pylist() for c in batch.columns)):
                found.update((word, toxic, fold) for word in set(WORDS.findall((text or "").lower())))
            word, toxic, fold = zip(*found) if found else ((), (), ())
            columns = [pa.array(word, pa.string()), pa.array(toxic, pa.int32()), pa.array(fold, pa.int32()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "fold", "n"])

    of = lambda toxic, fold: (F.col("toxic") == toxic) & (F.col("fold") == fold)
    rows = labelled.groupBy("toxic", "fold").count().collect()  # two rows for each fold
    sizes = Counter({(r["toxic"], r["fold"]): r["count"] for r in rows})
    counts = labelled.select("text", "toxic", "fold").mapInArrow(count, "word string, toxic int, fold int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
        *[F.sum(F.when(of(t, f), F.col("n")).otherwise(0)).alias(f"n{t}{f}") for t in (0, 1) for f in range(FOLDS)],
    )
    all_of = lambda toxic: sum(sizes[toxic, f] for f in range(FOLDS))
    counts = counts.filter(F.col("bad") >= max(2, 0.003 * all_of(1)))
    odds = (F.col("bad") + 0.5) / (F.col("good") + 0.5)
    words = counts.orderBy(odds.desc(), "word").limit(LISTED_WORDS).collect()
    lists = []
    for left_out in range(FOLDS + 1):
        folds = [f for f in range(FOLDS) if f != left_out]
        texts = [sum(sizes[t, f] for f in folds) for t in (0, 1)]
        listed = {}
        for r in words:
            good, bad = (sum(r[f"n{t}{f}"] for f in folds) for t in (0, 1))
            weight = math.log((bad + 0.5) / (texts[1] + 1)) - math.log((good + 0.5) / (texts[0] + 1))
            if bad >= max(2, 0.003 * texts[1]) and weight >= 2:
                listed[r["word"]] = weight
        lists.append(listed)
    return lists


def measure(text: str, listed: dict[str, float]) -> list[float]:
    """The features of a text: numbers that hardly depend on its length."""
    words = WORDS.findall(text.lower())
    hits = [at for at, word in enumerate(words) if word in listed]
    found = {words[at] for at in hits}
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR) : at + NEAR + 1]) for at in hits)
    disguised = DISGUISED.findall(text)
    unmasked = [re.sub(r"[\W\d_]", "", d.lower().translate(DISGUISES)) for d in disguised]
    letters = sum(map(len, words))
    marks = text.count("!") + text.count("?")
    n = max(1, len(words))
    return [
        len(hits) / n,
        sum(listed[words[at]] for at in hits) / n,
        float(len(found)),
        sum(listed[word] for word in found),
        max((listed[word] for word in found), default=0.0),
        near / n,
        sum(map(str.isupper, text)) / max(1, letters),
        marks / max(1, len(text)),
        (len(text) - letters - text.count(" ")) / max(1, len(text)),
        len(disguised) / n,
        float(sum(word in listed for word in unmasked)),
        math.log(n),
    ]


def _with_features(df: DataFrame, lists: list[dict[str, float]]) -> DataFrame:
    """(key, toxic, fold, features) of (key, toxic, fold, text); a missing fold means the list of all rows."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts, folds = part.column(3).to_pylist(), part.column(2).to_pylist()
                found = [measure(t or "", lists[FOLDS if f is None else f]) for t, f in zip(texts, folds)]
                columns = [*part.columns[:3], pa.array(found, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "toxic", "fold", "features"])

    kind = dict(df.dtypes)["key"]
    measured = df.select("key", "toxic", "fold", "text").mapInArrow(describe, f"key {kind}, toxic int, fold int, features array<double>")
    return measured.withColumn("features", array_to_vector("features"))


def score_toxicity(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_labelled: int = 50_000, trees: int = 20, seed: int = 0,
) -> DataFrame:
    """Learn from ``labels`` (``key``, ``label`` 0 or 1) and give every row's text a ``score`` from 0 to 1.

    Returns ``key`` and ``score``, the estimated chance that a text is toxic. Texts are described
    by how densely they use words that are typical of toxic texts (learned from the
    labelled rows), how near those stand to "you", and their shares of capitals, punctuation
    and disguised words. Boosted trees are fitted to four fifths of the labelled rows, and an
    isotonic regression turns their margin into a chance on the rest.

    The model is fitted to at most ``max_labelled`` labelled rows, chosen by a hash of the key;
    all rows are scored. Labels other than 0 and 1 and those of unknown keys are left out, and
    rows that repeat a key use the same label. Missing texts count as empty. Without labels of
    both kinds, every score is the share of toxic labels (0 if there are none). An empty table
    gives an empty result. Other columns are not used, whatever their names.
    """
    known = labels.filter(F.col(f"`{label}`").isin(0, 1) & F.col(f"`{key}`").isNotNull())
    known = known.groupBy(F.col(f"`{key}`").alias("k")).agg(F.max(f"`{label}`").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64(F.lit(seed), "k"), "k").limit(max_labelled)
    texts = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.lit(FOLDS)).cast("int")
    # The sample of labels has max_labelled short rows at most.
    labelled = texts.join(F.broadcast(known), F.col("key") == F.col("k")).select("key", "toxic", fold.alias("fold"), "text")
    labelled = materialize(labelled, "labelled")
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return texts.select(F.col("key").alias(key), F.lit(float(share)).alias("score"))

    lists = list_words(labelled)
    measured = materialize(_with_features(labelled, lists), "toxicity-features")
    fitted = measured.filter(F.col("fold") > 0)
    rest = measured.filter(F.col("fold") == 0)
    if fitted.select("toxic").distinct().count() < 2 or rest.select("toxic").distinct().count() < 2:
        fitted = rest = measured  # too few labels to set some aside
    boosted = GBTClassifier(
        featuresCol="features", labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.3, minInstancesPerNode=2, seed=seed
    ).fit(fitted)
    margin = vector_to_array("rawPrediction")[1]
    calibrated = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(
        boosted.transform(rest).select("toxic", margin.alias("margin"))
    )
    every = texts.select("key", F.lit(None).cast("int").alias("toxic"), F.lit(None).cast("int").alias("fold"), "text")
    scored = boosted.transform(_with_features(every, lists[-1:] * (FOLDS + 1))).select("key", margin.alias("margin"))
    return calibrated.transform(scored).select(F.col("key").alias(key), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
