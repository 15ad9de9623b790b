"""The streaming loader takes each export file that lands in a folder once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from tablecraft.plans import property_sales_sql as sql
from tablecraft.sources.tables import read_table
from tablecraft.streaming.export_loader import loaded_rows, quarantined_lines, start_export_loader


def land(lines: DataFrame, folder: str) -> None:
    """Write the lines of each file_name, in line_no order, as a text file."""
    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    text = ordered.select("file_name", F.coalesce("line", F.lit("")).alias("value"))
    text.write.mode("append").partitionBy("file_name").text(folder)


def load(spark, base, **options) -> None:
    start_export_loader(spark, f"{base}/in", f"{base}/raw", f"{base}/quarantine", f"{base}/checkpoint", **options).awaitTermination()


def test_restart_loads_each_file_once(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "housing_export_lines")
    names = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    for arrived in (names[:1], [], names[1:]):
        land(lines.filter(F.col("file_name").isin(arrived)) if arrived else lines.limit(0), f"{tmp_path}/in")
        load(spark, tmp_path, files_per_batch=1)
    assert_same_rows(loaded_rows(spark, f"{tmp_path}/raw"), odd_dir, sql.PROPERTY_SALES_CSV_LOAD)
    assert_same_rows(quarantined_lines(spark, f"{tmp_path}/quarantine"), odd_dir, sql.PROPERTY_SALES_CSV_REJECTS)


def test_large_files_are_read_in_blocks(spark, data_root, tmp_path):
    """More lines than one batch of rows, in files that Spark cuts into many blocks."""
    large = f"{data_root}/sf0.1"
    land(read_table(spark, large, "housing_export_lines"), f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        load(spark, tmp_path)
        assert_same_rows(loaded_rows(spark, f"{tmp_path}/raw"), large, sql.PROPERTY_SALES_CSV_LOAD)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
