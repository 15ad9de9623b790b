"""Column profiles computed in one pass over the table, then unpivoted to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from tablecraft.functions.util import quote


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL for floating columns (missing means either)."""
    c = F.col(quote(name))
    return F.when(~F.isnan(c), c) if _is_floating(df, name) else c


def _one_row_to_long(agg: DataFrame, names: list[str], value_name: str, value_type: str) -> DataFrame:
    cells = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(n).alias("column_name"),
            F.col(f"_v{i}").cast(value_type).alias(value_name),
        )
        for i, n in enumerate(names)
    ]
    return agg.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def null_profile(df: DataFrame) -> DataFrame:
    """(position, column_name, null_fraction): share of rows that are NULL (or NaN).

    One aggregate over the whole table; NULL fractions on an empty table.
    """
    names = df.columns
    agg = df.agg(
        *[F.avg(present_value(df, n).isNull().cast("double")).alias(f"_v{i}") for i, n in enumerate(names)]
    )
    return _one_row_to_long(agg, names, "null_fraction", "double")


def schema_profile(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) with SQL type names in upper case."""
    spark: SparkSession = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)]
    schema = StructType(
        [
            StructField("position", IntegerType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def cardinality_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(position, column_name, distinct_values): HyperLogLog++ estimates of distinct non-NULL values.

    Text compares by bytes; NaN is not counted. ``rsd`` is the relative standard
    deviation. The table is unpivoted into (column, 64-bit value hash) cells so one
    sketch aggregate grouped by column does the work: a single wide aggregate of one
    sketch per column has buffers too large for generated code.
    """
    names = df.columns
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.when(present_value(df, n).isNotNull(), F.xxhash64(present_value(df, n))).alias("h"),
            )
            for i, n in enumerate(names)
        ]
    )
    sketches = (
        df.select(F.explode(cells).alias("c"))
        .groupBy(F.col("c.i").alias("i"))
        .agg(F.approx_count_distinct("c.h", rsd=rsd).alias("n"))
    )
    positions = df.sparkSession.createDataFrame(
        [(i, i + 1, n) for i, n in enumerate(names)], "i int, position int, column_name string"
    )
    return (
        positions.join(sketches, "i", "left")
        .select("position", "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("distinct_values"))
        .orderBy("position")
    )
