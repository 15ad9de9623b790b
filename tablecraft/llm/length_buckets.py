"""Batches of documents of similar length, with the least padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.totals import running_total


def best_bucket_ends(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """At most ``buckets`` ends for which padding every length to its bucket's end costs least.

    ``lengths`` are distinct and ascending. Dynamic programming over the histogram: the least
    padded size of the first j lengths is that of some first i, plus the rows between times the
    j-th length. Each i is a line in that length; as lengths and row counts only rise, the
    lowest line is found by moving along their lower hull, so a bucket takes linear time.
    """
    n = len(lengths)
    below = [0]
    for rows in counts:
        below.append(below[-1] + rows)
    cost: list[int | None] = [0] + [None] * n  # of the first j lengths; None if they can't be reached
    choices = []
    for _ in range(min(buckets, n)):
        hull: deque[int] = deque()
        after, chosen = [0] + [None] * n, [0] * (n + 1)
        at = lambda i, length: cost[i] - below[i] * length
        for j, length in enumerate(lengths, 1):
            i = j - 1
            if cost[i] is not None:
                while len(hull) > 1 and (cost[i] - cost[hull[-2]]) * (below[hull[-1]] - below[hull[-2]]) <= (
                    cost[hull[-1]] - cost[hull[-2]]
                ) * (below[i] - below[hull[-2]]):
                    hull.pop()
                hull.append(i)
            while len(hull) > 1 and at(hull[1], length) <= at(hull[0], length):
                hull.popleft()
            chosen[j] = hull[0]
            after[j] = at(hull[0], length) + below[j] * length
        cost = after
        choices.append(chosen)
    found, j = [], n
    for chosen in reversed(choices):
        if j:
            found.append(int(lengths[j - 1]))
            j = chosen[j]
    return found[::-1]


def bucket_batches(
    df: DataFrame, length: str, buckets: int = 16, batch_tokens: int = 65_536, seed: int = 0
) -> DataFrame:
    """Put every row into a length bucket and a batch of about ``batch_tokens`` padded tokens.

    Adds ``bucket`` (from 0, by length), ``padded_length`` (its end), ``batch`` (from 0
    in the bucket) and ``place`` (from 0 in the batch). A batch holds as many rows of
    ``padded_length`` as the budget allows; a row longer than the budget is a batch of its
    own, and nothing is cut or left out. Rows enter a bucket's batches in a seeded random
    order. Missing and negative lengths count as 0; an empty table gives an empty result.
    Input columns with the names of the added ones are replaced.
    """
    size = F.greatest(F.coalesce(F.col(f"`{length}`").cast("long"), F.lit(0)), F.lit(0))
    # One row for each different length; n of them need texts of n * n / 2 tokens.
    bars = df.groupBy(size.alias("end")).agg(F.count("*").alias("rows")).orderBy("end").collect()
    ends = best_bucket_ends([b["end"] for b in bars], [b["rows"] for b in bars], buckets) or [0]
    all_ends = F.array(*[F.lit(e).cast("long") for e in ends])
    bucket = F.size(F.filter(all_ends, lambda end: end < size))
    placed = df.withColumn("bucket", bucket).withColumn("padded_length", F.get(all_ends, F.col("bucket")))
    shuffled = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c, t in df.dtypes if "map" not in t and "variant" not in t])
    placed = running_total(placed, [F.col("bucket")], [shuffled], F.lit(1), "place")
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return placed.withColumn("batch", F.floor(F.col("place") / rows).cast("long")).withColumn(
        "place", (F.col("place") % rows).cast("int")
    )
