"""Exactly-once incremental loading of CSV export files from a landing folder.

Arriving files are read line by line, in as many tasks as their size asks for, numbered and
parsed with the typed export rules. Spark's file-stream log in the checkpoint folder records
which files each micro-batch took, so a restart neither reloads nor skips a file; each batch's
good rows and quarantined lines are committed once (a retried batch finds the commit and does
nothing), so a file's rows appear all together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecraft.sources.csv_text import SALE_SCHEMA, parse_export_lines
from tablecraft.sources.tables import materialize, read_batches, write_once


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from lines (path, block, at, file_name, line) of text files.

    A large file is read in blocks. Lines are numbered in their block, in the order ``at`` that
    they were read in, and the lines of the file's earlier blocks are added.
    """
    here = Window.partitionBy("path", "block").orderBy("at")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.count("*").alias("n"))
    blocks = blocks.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.withColumn("here", F.row_number().over(here)).join(blocks, ["path", "block"])
    return numbered.select("file_name", (F.col("here") + F.col("before")).alias("line_no"), "line")


def start_export_loader(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the files of ``landing_dir`` into ``raw_dir`` (good rows) and ``quarantine_dir``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text = reader.load(landing_dir)
    # Files that Spark wrote lie in a folder named for each file; others go by their own name.
    name = F.col("file_name" if "file_name" in text.columns else "_metadata.file_name")
    lines = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        name.alias("file_name"), F.col("value").alias("line"),
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        read = materialize(batch.withColumn("at", F.monotonically_increasing_id()), "export-lines")
        good, bad = parse_export_lines(number_lines(read), SALE_SCHEMA)
        write_once(good, f"{raw_dir}/batch={batch_id}")
        write_once(bad, f"{quarantine_dir}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rows loaded so far: file_name, line_no and the 19 sale columns."""
    found = read_batches(spark, raw_dir)
    columns = [StructField("file_name", StringType()), StructField("line_no", LongType()), *SALE_SCHEMA.fields]
    return spark.createDataFrame([], StructType(columns)) if found is None else found


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame | None:
    """The lines set aside so far, with the reason; None before the first batch."""
    return read_batches(spark, quarantine_dir)
