"""From raw documents to batches for training: filter, deduplicate, mix and pack.

Every stage takes the documents that the one before it kept, and returns what is left with
the same columns (doc_id, text, lang, source, n_chars); the last one returns the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.jobs import mix_evenly_weighted
from tablecraft.llm.length_buckets import bucket_batches
from tablecraft.llm.near_duplicates import drop_near_duplicates
from tablecraft.llm.quality import filter_quality
from tablecraft.llm.repeats import remove_repeats
from tablecraft.llm.text import word_count
from tablecraft.sources.tables import materialize, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    return filter_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that occur earlier; those with no word left go."""
    cleaned = remove_repeats(docs, rewrite=True).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.filter((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, each copy a row: up to twice or not at all.

    The mix is computed without the texts, which are joined to it by a number that each row is
    stored with, as document ids may be missing or repeated.
    """
    numbered = materialize(docs.withColumn("id", F.monotonically_increasing_id()), "numbered")
    sized = materialize(numbered.select("id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed, _ = mix_evenly_weighted(sized)
    taken = mixed.filter(F.size("counted_for") > 0).select("id", "counted_for")
    return numbered.join(taken, "id").withColumn("copy", F.explode("counted_for")).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's length bucket and its batch of 65,536 padded tokens (words and an end)."""
    return bucket_batches(docs.select("doc_id", (word_count(F.col("text")) + 1).alias("n_tokens")), "n_tokens")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("length buckets", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each one keeps is stored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
