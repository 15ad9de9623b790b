"""How the wording of each source differs from the other sources of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import materialize

# Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII; the rest parts them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
HELD_TERMS = 1_000_000  # terms of all sources together that a worker counts at a time
SCALE = 1_000_000_000  # shares are whole numbers of this part
CELLS = 1_000_000  # terms times sources that a task compares at a time
ASKED_SOURCES = 256  # sources that a task compares with all others
TERM = ["digest", "twin"]  # what stands for a term: its hash, and a number where terms share one


def count_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """How often each term occurs in pieces of the documents (lang, source, text).

    A row for each piece, source and term: ``lang``, ``source``, ``digest`` (the term's hash), ``n``
    occurrences in ``docs`` documents, the ``term`` and whether it is the ``first`` row with it
    in its piece.
    """
    kinds = {"lang": pa.string(), "source": pa.string(), "digest": pa.int64(), "n": pa.int64(), "docs": pa.int64(),
             "term": pa.string(), "first": pa.bool_()}

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        digests: dict[bytes, int] = {}
        for (lang, source), (occurrences, documents) in held.items():
            terms = list(occurrences)
            first = [t not in digests for t in terms]
            digests.update((t, xxhash.xxh64_intdigest(t) >> (64 - digest_bits)) for t, new in zip(terms, first) if new)
            found = np.fromiter(map(digests.__getitem__, terms), np.uint64, len(terms)).view(np.int64)
            columns = [
                [lang] * len(terms), [source] * len(terms), found, list(occurrences.values()),
                list(map(documents.__getitem__, terms)), pa.array(terms, pa.binary()).cast(pa.string()), first,
            ]
            batch = pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds)
            )
            for at in range(0, batch.num_rows, 100_000):
                yield batch.slice(at, 100_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    terms = text.encode().translate(TERM_BYTES).split()
                    occurrences, documents = held[lang, source]
                    occurrences.update(terms)
                    documents.update(set(terms))
                if sum(len(n) for n, _ in held.values()) >= HELD_TERMS:
                    yield from rows(held)
                    held.clear()
        yield from rows(held)

    schema = "lang string, source string, digest long, n long, docs long, term string, first boolean"
    return docs.select("lang", "source", "text").mapInArrow(count, schema)


def _kept_terms(pieces: DataFrame, least_docs: int) -> DataFrame:
    """The occurrences ``n`` per source of the terms in enough documents of their language, and ``in_lang`` in all.

    Exactly one row of a language's term is its ``lead``. Only digests and counts are shuffled.
    """
    sums = pieces.groupBy("lang", "source", *TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", *TERM)  # a row for each source of the language at most
    found = sums.select(
        "lang", "source", *TERM, "n", F.sum("n").over(same).alias("in_lang"), F.sum("docs").over(same).alias("lang_docs"),
        (F.col("source") == F.min("source").over(same)).alias("lead"),
    )
    return materialize(found.filter(F.col("lang_docs") >= least_docs).drop("lang_docs"), "kept-terms")


def _spelling(pieces: DataFrame, terms: DataFrame) -> DataFrame:
    """The least and the greatest text of each of the ``terms``; they differ where hashes collide."""
    texts = pieces.filter("first").select(*TERM, "term").join(terms.select(*TERM).distinct(), TERM, "left_semi")
    return texts.groupBy(*TERM).agg(F.min("term").alias("term"), F.max("term").alias("other"))


def _tell_apart(pieces: DataFrame, collided: DataFrame) -> DataFrame:
    """Number the terms that share one of the ``collided`` digests as ``twin`` 0, 1, ..."""
    texts = pieces.join(collided.select("digest"), "digest", "left_semi").select("digest", "term").distinct()
    number = F.row_number().over(Window.partitionBy("digest").orderBy("term")) - 1  # a handful of terms each
    return pieces.drop("twin").join(texts.withColumn("twin", number), ["digest", "term"], "left").fillna(0, ["twin"])


def _share(n: Column, total: Column) -> Column:
    """One more than ``SCALE`` times ``(n + 1) / total``, rounded down."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), total.cast("decimal(20,0)")) + 1


def compare_sources(df: DataFrame, least_docs: int = 3, top: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by how often they use its terms.

    ``df`` has the columns ``lang``, ``source`` and ``text``; missing values count as empty
    text. A language keeps the terms that at least ``least_docs`` of its documents hold. A
    source's share of a term is ``p = 1 + floor(10**9 * (count + 1) / (all its counts + kept terms))``, and
    two shares are ``floor((p - q)**2 / q)`` apart. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1, by value, then item):

    * part ``pair``: for each other source of the language, the sum over all kept terms;
    * part ``term``: the ``top`` terms that the source uses more than its language does.

    Sources without kept terms have pairs too. An empty table gives an empty result, and
    repeated documents each count. Other columns are not used, whatever their names.

    The tasks that count write terms and their hashes side by side. What is shuffled by
    term are only the hashes; texts are read for the terms that a language keeps, to find
    hashes that stand for several terms (those are then counted apart), and joined
    to the terms in the result. A frequent term is one row per source when it is
    shuffled, and terms are compared in slices, so that no language has to fit in a task.
    """
    docs = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    pieces = materialize(count_terms(docs, digest_bits), "term-counts").withColumn("twin", F.lit(0))
    kept = _kept_terms(pieces, least_docs)
    spelling = materialize(_spelling(pieces, kept), "term-texts")
    collided = spelling.filter("term <> other")
    if not collided.isEmpty():
        pieces = materialize(_tell_apart(pieces, collided), "term-counts")
        kept = _kept_terms(pieces, least_docs)
        spelling = _spelling(pieces, kept)

    by_lang = kept.groupBy(F.col("lang").alias("l")).agg(F.count_if("lead").alias("terms"), F.sum("n").alias("in_lang"))
    by_source = kept.groupBy(F.col("lang").alias("l"), F.col("source").alias("s")).agg(F.sum("n").alias("in_source"))
    sources = docs.select("lang", "source").distinct().join(by_lang, F.col("lang") == F.col("l"), "left").drop("l")
    sources = sources.join(by_source, (F.col("lang") == F.col("l")) & (F.col("source") == F.col("s")), "left")
    sources = sources.fillna(0, ["terms", "in_lang", "in_source"])
    lang = Window.partitionBy("lang")  # a row for each source
    sources = materialize(
        sources.select(
            "lang", "source", (F.row_number().over(lang.orderBy("source")) - 1).alias("place"),
            F.count("*").over(lang).alias("sources"), "terms", (F.col("in_source") + F.col("terms")).alias("source_total"),
            (F.col("in_lang") + F.col("terms")).alias("lang_total"),
        ),
        "sources",
    )
    shares = kept.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("source_total")))

    q = _share(F.col("in_lang"), F.col("lang_total"))
    more = shares.withColumn("q", q).filter("p > q").selectExpr("lang", "source", *TERM, "(p - q) * (p - q) div q AS value")
    own = Window.partitionBy("lang", "source")
    best = more.withColumn("rank", F.rank().over(own.orderBy(F.desc("value")))).filter(F.col("rank") <= top)
    best = best.join(spelling.withColumnRenamed("term", "item"), TERM)
    order = own.orderBy(F.desc("value"), "item")
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    pairs = _pair_sums(shares, sources).withColumn("rank", F.row_number().over(order))
    result = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*result).union(best.withColumn("part", F.lit("term")).select(*result))


def _pair_sums(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """How far each source is from each other one: (lang, source, item, value).

    Terms are dealt into slices. A task holds the shares of a slice as a table of terms by
    sources, fills in those of terms that a source lacks, and compares some of the sources
    with all of them.
    """
    slices = F.expr(f"1 + terms * sources div {CELLS}")
    asked = F.explode(F.sequence(F.lit(0), F.expr(f"(sources - 1) div {ASKED_SOURCES}"))).alias("asked")
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("source_total"))).otherwise(1).alias("p")
    terms = shares.select(
        "lang", F.pmod(F.xxhash64(*TERM), slices).alias("slice"), asked, *TERM, F.col("place").cast("long").alias("place"), "p"
    )
    sources = sources.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    sources = sources.select("lang", "slice", asked, F.col("place").cast("long").alias("place"), "source", none)

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("place")
        names, absent = sources["source"].to_pylist(), sources["p"].to_numpy()
        keys = np.stack([terms[c].to_numpy().astype(np.int64) for c in TERM], axis=1)
        _, row = np.unique(keys, axis=0, return_inverse=True)
        table = np.tile(absent, (int(row.max(initial=-1)) + 1, 1))
        table[row.ravel(), terms["place"].to_numpy()] = terms["p"].to_numpy()
        lang, first = sources["lang"][0].as_py(), sources["asked"][0].as_py() * ASKED_SOURCES
        found = []
        for place in range(first, min(first + ASKED_SOURCES, len(names))):
            apart = table[:, place, None] - table
            others = [at for at in range(len(names)) if at != place]
            found.append(pa.table({
                "lang": pa.array([lang] * len(others), pa.string()),
                "source": pa.array([names[place]] * len(others), pa.string()),
                "item": pa.array([names[at] for at in others], pa.string()),
                "value": (apart * apart // table).sum(axis=0)[others].astype(np.int64),
            }))
        return pa.concat_tables(found)

    group = ["lang", "slice", "asked"]
    sums = terms.groupBy(*group).cogroup(sources.groupBy(*group)).applyInArrow(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
