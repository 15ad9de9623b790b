"""Running totals and gapless numbers inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import materialize


def running_total(
    df: DataFrame, group: Sequence[Column], order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    With a ``value`` of 1 it numbers each group's rows from 0 without gaps. Missing values
    add nothing, missing group keys form one group, and tied rows follow one another in an
    arbitrary order that is fixed once. An input column called ``name`` is replaced.

    Rows are cut into ranges of (group, order) and stored, so that no group has to fit in
    one task: totals run inside each range, and the sums of a group's earlier ranges are
    added. There are no more such sums than ranges plus groups.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"g{i}" for i in range(len(group))]
    by = [f"o{i}" for i in range(len(order))]
    work = df.select(
        F.struct("*").alias("row"),
        *[c.alias(k) for c, k in zip(group, keys)],
        *[c.alias(k) for c, k in zip(order, by)],
        F.coalesce(value.cast("long"), F.lit(0)).alias("value"),
        F.monotonically_increasing_id().alias("tie"),
    )
    work = work.repartitionByRange(ranges, *keys, *by, "tie").withColumn("range", F.spark_partition_id())
    work = materialize(work, "totals")
    here = Window.partitionBy("range", *keys).orderBy(*by, "tie").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = work.groupBy("range", *keys).agg(F.sum("value").alias("sum"))
    sums = sums.select(
        F.col("range").alias("r"),
        *[F.col(k).alias(f"s{k}") for k in keys],
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
    )
    same = F.col("range") == F.col("r")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"s{k}"))
    total = F.coalesce(F.sum("value").over(here), F.lit(0))
    joined = work.withColumn("here", total).join(sums, same)
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c != name]
    return joined.select(*kept, (F.col("here") + F.col("before")).alias(name))
