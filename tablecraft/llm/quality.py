"""Quality rules for documents, run as a cascade that stops at the first rejection."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.text import WORD, whole_text, words
from tablecraft.sources.tables import materialize

WINDOW = 5  # words in a row that count as a repetition when they come again
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: ``rejects`` makes the condition from named measures."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


RULES = (
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("many_symbols", lambda m: m["n_symbols"] * 10 > m["n_words"]),
    Rule("many_capitals", lambda m: m["n_capitals"] * 10 > m["word_chars"] * 4),
    Rule("odd_word_length", lambda m: (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 30)),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] > 3) & (m["n_dup_lines"] * 10 > m["n_lines"] * 4)),
    Rule("repeated_words", lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 20),
)


def _chars_left(text: Column, removed: str) -> Column:
    return F.length(F.regexp_replace(text, removed, "")).cast("long")


def _text_measures(text: Column, found: Column, lines: Column) -> dict[str, Column]:
    """The measures of a text that need one expression each, from its words and lines."""
    return {
        "n_words": F.size(found).cast("long"),
        "word_chars": F.length(F.concat_ws("", found)).cast("long"),
        "n_symbols": _chars_left(text, r"[^#*$%&|<>]+"),
        "n_capitals": _chars_left(text, r"\P{Lu}+"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def _with_repeats(df: DataFrame, wanted: Column) -> DataFrame:
    """Add ``n_repeat_words`` where ``wanted`` holds: the words in windows found twice or more.

    Windows are compared by a 64-bit hash. Only texts in which a hash comes again have
    their windows sorted, so that equal ones become neighbours.
    """
    at = F.sequence(F.lit(0), F.size("found") - WINDOW)
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get("found", i + k) for k in range(WINDOW)]))
    df = df.withColumn("hashes", F.when(wanted & (F.size("found") >= WINDOW), hashes))
    again = F.size(F.array_distinct("hashes")) < F.size("hashes")
    pairs = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("pairs", F.when(again, F.sort_array(pairs)))
    equal = lambda x, j: F.coalesce(F.get("pairs", j).getField("h") == x.getField("h"), F.lit(False))
    repeated = F.filter("pairs", lambda x, j: equal(x, j - 1) | equal(x, j + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x.getField("i")))
    # Each start covers WINDOW words, less those that the start before it has covered.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct(
            (a.getField("n") + F.least(F.lit(WINDOW), i - a.getField("last"))).alias("n"), i.alias("last")
        ),
        lambda a: a.getField("n"),
    )
    n = F.when(F.col("pairs").isNotNull(), covered).otherwise(F.lit(0).cast("long"))
    return df.withColumn("n_repeat_words", n).drop("hashes", "pairs")


def _split(df: DataFrame, text: str) -> DataFrame:
    """The rows as ``row``, beside their whole ``text`` and its words and lines."""
    df = df.select(F.struct("*").alias("row"), whole_text(F.col(f"`{text}`")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return df.withColumn("found", words(F.col("text"))).withColumn("lines", lines)


def measure_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """Add every measure of ``MEASURES`` (long) to each row; a missing text counts as empty.

    Input columns with the names of measures are replaced.
    """
    split = _with_repeats(_split(df, text), F.lit(True))
    measures = _text_measures(F.col("text"), F.col("found"), F.col("lines"))
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c not in MEASURES]
    return split.select(*kept, *[c.alias(k) for k, c in measures.items()], "n_repeat_words")


def first_rejection(measures: Mapping[str, Column], rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects, or null. Later rules are then not evaluated."""
    chain = F.lit(None).cast("string")
    for rule in reversed(rules):
        chain = F.when(rule.rejects(measures), F.lit(rule.name)).otherwise(chain)
    return chain


def judge_quality(
    df: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add the named ``measures`` to each row, and ``reason``: the first of ``rules`` to reject it, or null.

    Measures that aren't named are taken only of the texts that reach a rule which needs
    them. A missing text counts as empty; input columns with the names of added ones are replaced.
    """
    split = _with_repeats(_split(df, text), F.lit(True))
    found = _text_measures(F.col("text"), F.col("found"), F.col("lines"))
    split = split.withColumns({m: c for m, c in found.items() if m in measures})
    named = {**found, **{m: F.col(m) for m in measures}, "n_repeat_words": F.col("n_repeat_words")}
    added = [*measures, "reason"]
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c not in added]
    return split.select(*kept, *measures, first_rejection(named, rules).alias("reason"))


def order_rules(
    df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 2000, seed: int = 0
) -> list[Rule]:
    """The rules by how much they reject for what they cost, the best first.

    Cost (seconds) and rejected share are measured rule by rule on a random sample of about
    ``sample_rows`` texts; the time that a rule without any work takes is no part of the cost.
    The order changes how long a cascade takes and which of several reasons it names, never
    what it rejects.
    """
    rows = df.count()
    if not rows:
        return list(rules)
    share = min(1.0, sample_rows / rows)
    sample = materialize(df.select(F.col(f"`{text}`").alias("text")).sample(share, seed), "quality-sample")

    def run(rule: Rule) -> float:
        # Built anew for each run: a query that runs again takes its first stage from the run before.
        rejected = _reject(sample, "text", [rule]).agg(F.avg(F.col("reason").isNotNull().cast("double")))
        return rejected.collect()[0][0] or 0.0

    def measure(rule: Rule) -> tuple[float, float]:
        run(rule)  # compiles the rule's code, which isn't part of its cost
        began = time.perf_counter()
        found = run(rule)
        return found, time.perf_counter() - began

    _, idle = measure(Rule("nothing", lambda m: F.lit(False)))
    ranked = []
    for place, rule in enumerate(rules):
        found, spent = measure(rule)
        ranked.append((-found / max(spent - idle, 0.001), place, rule))
    return [rule for _, _, rule in sorted(ranked, key=lambda r: r[:2])]


def _reject(df: DataFrame, text: str, rules: Sequence[Rule]) -> DataFrame:
    """The rows as ``row`` with the ``reason`` of their rejection.

    Rules before the one on repeated words decide first; only texts that pass them have
    their windows hashed, and the rules after it see only what it lets through.
    """
    split = _split(df, text)
    measures = _text_measures(F.col("text"), F.col("found"), F.col("lines"))
    at = next((i for i, r in enumerate(rules) if r.name == "repeated_words"), None)
    if at is None:
        return split.select("row", first_rejection(measures, rules).alias("reason"))
    split = split.withColumn("early", first_rejection(measures, rules[:at]))
    split = _with_repeats(split, F.col("early").isNull())
    late = first_rejection({**measures, "n_repeat_words": F.col("n_repeat_words")}, rules[at:])
    return split.select("row", F.coalesce("early", late).alias("reason"))


def filter_quality(df: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """The rows whose text no rule rejects, unchanged.

    Without ``rules``, those of ``RULES`` run in the order that ``order_rules`` finds. A
    missing or empty text has too few words; an empty table stays empty.
    """
    rules = order_rules(df, text) if rules is None else rules
    # The row number keeps the optimizer from moving the filter below the measures, where it
    # would repeat each of their expressions once for every use.
    judged = _reject(df, text, rules).withColumn("at", F.monotonically_increasing_id())
    kept = judged.filter(F.col("reason").isNull() & (F.col("at") >= 0))
    return kept.select(*[F.col("row").getField(c).alias(c) for c in df.columns])
