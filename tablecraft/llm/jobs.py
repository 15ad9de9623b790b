"""One function for each named job on a text corpus, taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import (
    divergence,
    language_model,
    length_buckets,
    merkle,
    mixing,
    neighbours,
    quality,
    repeats,
    sharding,
    toxicity,
    warc,
)
from tablecraft.llm import near_duplicates as simhash
from tablecraft.llm import token_files as ids
from tablecraft.llm.text import whole_text, word_count
from tablecraft.llm.totals import running_total
from tablecraft.sources.tables import materialize, read_table

SHARDS = 24


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in a length bucket and a batch of 65,536 padded tokens.

    A token is a word, and each document ends with one more.
    """
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", (word_count(F.col("text")) + 1).alias("n_tokens"))
    return length_buckets.bucket_batches(sized, "n_tokens")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge_quality(docs, quality.order_rules(docs), measures=measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("reason").isNull()).alias("kept")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, its slot there, and its shard if there were 25."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(whole_text(F.col("text"))).cast("long") + 8).alias("size"),
        F.crc32(whole_text(F.col("text")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when the sources are mixed 3 : 1 : 2 : 3 : ...

    Together the sources give 1.5 times the words there are, none more than twice its own.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed, shares = mix_evenly_weighted(docs)
    shares = shares.withColumnRenamed("source", "of")
    joined = mixed.join(shares, F.col("source").eqNullSafe(F.col("of")))
    taken = (F.col("size") * F.size("counted_for")).alias("taken")
    return joined.select("doc_id", "size", "source_size", "target", taken)


def mix_evenly_weighted(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, passes: int = 2):
    """Mix ``docs`` (source, size) with repeating ``weights`` by the order of source names.

    Returns the documents with ``counted_for`` and the sources with their size and target.
    """
    sums = docs.groupBy("source").agg(F.sum("size").alias("size"))
    placed = running_total(sums, [F.lit(0)], [F.col("source").isNull(), F.col("source")], F.lit(1), "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(placed.select("source", "size", weight.alias("weight")), "source-weights")
    total = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shares = materialize(mixing.capped_shares(sources, share * total, passes), "source-targets")
    quotas = shares.select("source", F.col("target").alias("quota"))
    mixed = mixing.mix_sources(docs.withColumn("sources", F.array("source")), "size", "sources", quotas, passes)
    return mixed.drop("sources"), shares.select("source", F.col("size").alias("source_size"), "target")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates (up to 4 bits)."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as files of token ids, and read back where each one lies.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = ids.write_token_files(read_table(spark, data_dir, "documents"), tokenizer)
    return ids.read_token_files(written).withColumnRenamed("key", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, equal pages as revisits, and read the archives back."""
    index = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a model that has not seen a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = language_model.score_texts(docs, ~held_out)
    return scores.withColumn("held_out", held_out)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in wording, and each one's most typical terms."""
    return divergence.compare_sources(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, by a model that has not seen the labels of a third of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(docs, labels)
    predicted = (F.col("score") >= 0.7).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the data set, tried with a third of the texts altered."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
        merkle.leaf_digest(*fields, F.translate("text", capitals, capitals.lower())),
    )
    proved = merkle.prove_rows(docs, "lang", "doc_id", merkle.leaf_digest(*fields, F.col("text")), altered)
    beside = F.transform("proof", lambda level: F.concat(level["left"], level["right"]))
    return proved.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        "folded_root", "verified",
    )
