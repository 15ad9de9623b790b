"""Parquet and catalog tables: scans, stored results and safe replacement.

Stored results live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor sees them and lineage can be cut by
reading them back. Each write goes to a fresh version folder and the catalog table is
then pointed at it, so a reader never sees a half-written table and a table that is
being read is never overwritten in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.util import quote


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``: every row and column, pruned lazily by Catalyst."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(name)


def workspace(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream state and checkpoints.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint folder, else a
    folder in the session's warehouse, which executors share as well.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tablecraft"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


# Marks the tables that this library created and may replace.
OWN_TABLE = "tablecraft.stored"


def _quoted(name: str) -> str:
    """``table`` or ``database.table`` with each part quoted."""
    return ".".join(quote(part) for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage folder of a catalog table, or None when it does not exist."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def table_root(spark: SparkSession, name: str) -> str:
    """The folder holding every stored version of table ``name`` (of the current database, unless it names one)."""
    full = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    return f"{workspace(spark)}/tables/{full}"


def _new_version(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark, name)}/v-{uuid.uuid4().hex}"


def _strip_scheme(path: str) -> str:
    """A local path without its ``file:`` scheme (``file:/x`` and ``file:///x`` alike)."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def refuse_foreign_table(spark: SparkSession, name: str) -> None:
    """Raise when ``name`` is a table that this library did not create."""
    if table_exists(spark, name):
        marked = spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").filter(F.col("key") == OWN_TABLE)
        if marked.isEmpty():
            raise ValueError(f"table {name!r} was not created by this library; not replacing it")


def _create_own_table(spark: SparkSession, name: str, location: str, schema: StructType | None = None) -> None:
    """Create ``name`` over ``location``, in place of a table of this library if there is one.

    The tables are external, so dropping one removes the catalog entry and no data.
    """
    refuse_foreign_table(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    spark.sql(f"ALTER TABLE {_quoted(name)} SET TBLPROPERTIES ('{OWN_TABLE}' = 'true')")


def refuse_if_reading(df: DataFrame, spark: SparkSession, name: str) -> None:
    """Raise when ``df`` reads the files of table ``name`` (overwriting would lose them)."""
    location = table_location(spark, name)
    if not location:
        return
    target = _strip_scheme(location).rstrip("/")
    for f in df.inputFiles():
        if _strip_scheme(f).startswith(target + "/"):
            raise ValueError(f"refusing to overwrite table {name!r}: the query reads it")


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` completely to a new version folder, then make ``name`` point at it.

    The previous version stays readable until the switch, so replacement is all or
    nothing from a reader's view, and ``df`` may read the table it replaces. A table of
    the same name that this library did not create is never replaced. Returns the
    stored table.
    """
    refuse_foreign_table(spark, name)
    location = _new_version(spark, name)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    point_table(spark, name, location)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quoted(name)}")
    return spark.table(name)


def store_steps(spark: SparkSession, steps: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Store each named result in turn as table ``<name>_result`` and list them.

    Returns ``step`` (from 1), ``analysis``, ``table_name`` and ``result_rows``, one row per step.
    """
    done = []
    for i, (name, result) in enumerate(steps, 1):
        stored = publish_table(spark, result, f"{name}_result")
        done.append((i, name, f"{name}_result", stored.count()))
    return spark.createDataFrame(done, "step int, analysis string, table_name string, result_rows long")


def recreate_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """DROP TABLE IF EXISTS, then create it empty with ``schema`` in a fresh folder.

    Only a table this library created is dropped (see ``publish_table``).
    """
    _create_own_table(spark, name, _new_version(spark, name), schema)
    return spark.table(name)


def insert_select(df: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """INSERT INTO ... SELECT: append ``df`` by column position, cast to the table's types.

    Refuses a target that ``df`` itself reads.
    """
    spark = df.sparkSession
    refuse_if_reading(df, spark, name)
    df.write.insertInto(name, overwrite=overwrite)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_write(spark: SparkSession, path: str) -> str | None:
    """The folder of the complete write that ``write_once`` made for ``path``, if there is one."""
    for attempt in sorted(_children(spark, path)):
        if path_exists(spark, f"{path}/{attempt}/_SUCCESS"):
            return f"{path}/{attempt}"
    return None


def write_once(df: DataFrame, path: str, source: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` in the format ``source`` for ``path`` unless that was done before; returns the written folder.

    Each attempt has a folder of its own, which holds ``_SUCCESS`` once it is complete. So a
    repeated call (a retried stream batch) does nothing after a complete write, and starts
    anew after one that was cut short, whose rows nobody reads.
    """
    spark = df.sparkSession
    done = committed_write(spark, path)
    if done is None:
        done = f"{path}/attempt-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(source).partitionBy(*partition_by).save(done)
    return done


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folders of the complete batches ``<root>/batch=N`` that ``write_once`` wrote, by number."""
    numbers = sorted(int(b.split("=", 1)[1]) for b in _children(spark, root) if b.startswith("batch="))
    found = {n: committed_write(spark, f"{root}/batch={n}") for n in numbers}
    return {n: path for n, path in found.items() if path}


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the complete batches ``<root>/batch=N``; None if there are none."""
    found = committed_batches(spark, root)
    return spark.read.parquet(*found.values()) if found else None


def publish_batches(spark: SparkSession, name: str, batches: dict[int, str]) -> DataFrame:
    """Make table ``name`` hold the rows of ``batches`` (number: folder), each a partition ``batch``.

    A table that holds the first of these batches already only gets the new ones, each in one
    step, so that readers see a batch whole or not at all. No data is copied.
    """
    refuse_foreign_table(spark, name)
    first, folder = next(iter(batches.items()))
    holds = "tablecraft.first_batch"
    known = table_exists(spark, name) and spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").filter(
        (F.col("key") == holds) & (F.col("value") == folder)
    )
    if not known or known.isEmpty():
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
        columns = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema.fields]
        spark.sql(
            f"CREATE TABLE {_quoted(name)} ({', '.join(columns)}, batch INT) USING parquet PARTITIONED BY (batch) "
            f"LOCATION '{_new_version(spark, name)}' TBLPROPERTIES ('{OWN_TABLE}' = 'true', '{holds}' = '{folder}')"
        )
    for number, path in batches.items():
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD IF NOT EXISTS PARTITION (batch = {number}) LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialize(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared workspace and read it back.

    Cuts the lineage (a retried task reads the stored rows instead of recomputing them,
    so sampled range bounds or other run-dependent choices stay fixed) in a single job.
    """
    spark = df.sparkSession
    path = f"{workspace(spark)}/scratch/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    if partition_by:  # the columns keep their types and order
        return spark.read.schema(df.schema).parquet(path).select(*[quote(c) for c in df.columns])
    return spark.read.parquet(path)


def point_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Make catalog table ``name`` read the Parquet files at ``location`` (one of its versions).

    A table of the same columns is switched in one step, so that readers always find it.
    """
    refuse_foreign_table(spark, name)
    fresh = spark.read.parquet(location)
    same = table_exists(spark, name) and spark.table(name).dtypes == fresh.dtypes
    if same and not any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        _create_own_table(spark, name, location)
    return spark.table(name)


def latest_committed_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The complete write of ``<root>/batch=N`` with the greatest N (below ``before``).

    Stream sinks write one version per micro-batch; this finds the current one from
    storage alone, so a restart in a new session needs no catalog state.
    """
    numbers = sorted((int(b.split("=", 1)[1]) for b in _children(spark, root) if b.startswith("batch=")), reverse=True)
    for n in numbers:
        if before is None or n < before:
            done = committed_write(spark, f"{root}/batch={n}")
            if done:
                return done
    return None
