"""Binary files that tasks write to and read from the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from tablecraft.sources.tables import workspace


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for files of tasks, below the session's shared folder."""
    return f"{workspace(spark)}/files/{label}-{uuid.uuid4().hex}"


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path on it."""
    if uri.startswith("s3a:"):
        uri = "s3:" + uri[4:]
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """A new file under a name of its own, open for writing, and its URI.

    A task that is run again writes another file. Readers only know files from the rows that
    finished tasks return, so what a lost task leaves is never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = filesystem(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None), uri


def open_for_reading(uri: str):
    """A file, open for reading at any place."""
    system, path = filesystem(uri)
    return system.open_input_file(path)
