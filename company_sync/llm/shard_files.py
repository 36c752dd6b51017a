"""Helpers for files that Spark tasks write directly to shared storage.

Each task attempt writes to a unique file name and reports that name in its output rows. Spark commits
the rows of only one attempt to the directory's index, and readers discover files through that index, so
files from failed or speculative attempts are never read. The directory must be accessible to Arrow's
file systems: a mounted path, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from company_sync.sources.files import SharedPath


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI for tasks. As in Spark, a plain path resolves to the default file system."""
    return quote(SharedPath(spark, str(folder)).qualified(), safe="/:@")


def create_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file from within a task and return its name and output stream."""
    file_name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    fs, path = FileSystem.from_uri(folder_uri)
    fs.create_dir(path)
    return file_name, fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=2**20
    )


def open_file(folder_uri: str, file_name: str) -> pa.NativeFile:
    """Open a file in the directory for random-access reads."""
    fs, path = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{path}/{file_name}")


def commit_index(entries: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks and save their output rows as the index. Fails if the index already exists."""
    entries.write.parquet(f"{folder}/index")
    return read_index(entries.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that lists the contents of the directory's files and their locations."""
    return spark.read.parquet(f"{folder}/index")
