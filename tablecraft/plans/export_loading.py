"""Loading export files as they arrive, each exactly once, into the raw sale table.

The lines of all files that have arrived are one table. A batch first records which files it
takes, then writes their good rows and their bad lines. Each of the three is written once
(``write_once``); a run that was cut short is finished by the next one with the same files. So a
file is neither skipped nor loaded again, and its rows appear all together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.csv_text import parse_export_lines
from tablecraft.sources.tables import committed_batches, publish_batches, read_batches, write_once

FIRST_EXPORTS = 1  # batch 0 of the raw table holds the recorded sales


def _load(lines: DataFrame, root: str, number: int, files: str) -> None:
    """Write the good rows and bad lines of one batch, as far as that isn't done."""
    taken = lines.join(lines.sparkSession.read.parquet(files), "file_name", "left_semi")
    good, bad = parse_export_lines(taken)
    write_once(good, f"{root}/rows/batch={number}")
    write_once(bad, f"{root}/rejects/batch={number}")


def load_new_files(lines: DataFrame, root: str, files_per_batch: int | None = None) -> None:
    """Load the files in ``lines`` (file_name, line_no, line) that no earlier call has loaded.

    They are taken in the order of their names, ``files_per_batch`` at a time or all at once.
    Only one call at a time may work on ``root``.
    """
    spark = lines.sparkSession
    batches = committed_batches(spark, f"{root}/files")
    loaded = committed_batches(spark, f"{root}/rejects")  # written last
    for number, files in batches.items():
        if number not in loaded:
            _load(lines, root, number, files)
    number = max(batches, default=FIRST_EXPORTS - 1)
    while True:
        new = lines.select("file_name").distinct()
        known = read_batches(spark, f"{root}/files")
        if known is not None:
            new = new.join(known, "file_name", "left_anti")
        if files_per_batch:
            new = new.orderBy("file_name").limit(files_per_batch)
        if new.isEmpty():
            return
        number += 1
        _load(lines, root, number, write_once(new, f"{root}/files/batch={number}"))
        if not files_per_batch:  # that took them all
            return


def append_to_tables(spark: SparkSession, raw: DataFrame, root: str, raw_table: str, quarantine_table: str) -> DataFrame:
    """Add the loaded batches to the raw sale table, after the sales in ``raw``, and to the quarantine.

    Returns the raw table: ``file_name`` and ``line_no`` (missing for the sales in ``raw``), the sale
    columns and ``batch``. Nothing is copied but ``raw``, once.
    """
    recorded = raw.select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), *raw.columns)
    write_once(recorded, f"{root}/rows/batch=0")
    rejects = committed_batches(spark, f"{root}/rejects")
    if rejects:
        publish_batches(spark, quarantine_table, rejects)
    return publish_batches(spark, raw_table, committed_batches(spark, f"{root}/rows"))
