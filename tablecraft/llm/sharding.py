"""Assigning records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.totals import running_total


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record key.

    Every shard draws a number from the hash of (key, shard), and the lowest of
    ``-log(u) / weight`` wins: a shard gets records in proportion to its weight. A new
    shard only takes records into itself, and a removed one only gives its own away. Keys
    count as text, so an id has the same shard as an integer or a string; all missing keys
    share a shard. Shards of weight 0 get nothing.
    """
    drawing = [(i, float(w)) for i, w in enumerate(weights) if w > 0]
    if not drawing:
        raise ValueError("no shard has a positive weight")
    text = key.cast("string")
    bids = []
    for i, weight in drawing:
        # The upper 53 bits of the hash as a number strictly between 0 and 1.
        u = (F.shiftrightunsigned(F.xxhash64(text, F.lit(i)), 11).cast("double") + 0.5) / float(1 << 53)
        bids.append(F.struct((-F.log(u) / weight).alias("cost"), F.lit(i).alias("shard")))
    return (F.least(*bids) if len(bids) > 1 else bids[0]).getField("shard")


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, from ``key``, and ``slot``, the record's place in its shard from 0.

    Slots follow the key and have no gaps; records that repeat a key share its shard and
    take slots of their own. Input columns called ``shard`` or ``slot`` are replaced.
    """
    placed = df.withColumn("shard", rendezvous_shard(F.col(f"`{key}`"), weights))
    return running_total(placed, [F.col("shard")], [F.col(f"`{key}`")], F.lit(1), "slot")
