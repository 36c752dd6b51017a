"""Small-file I/O through the Hadoop FileSystem API, so that any shared storage is supported."""

from __future__ import annotations

import os
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# File systems whose rename is atomic and fails if the target already exists.
EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")


class SharedPath:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any job."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def matches(self) -> dict[str, float]:
        """Glob this path and map the matching names, in order, to their modification times in epoch seconds."""
        statuses = self._files.globStatus(self._path) or []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write a small UTF-8 file, failing if it already exists unless `overwrite` is set."""
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, target: SharedPath) -> bool:
        """Atomically publish this fully written file as `target`, returning False if `target` exists.

        Only one of several concurrent callers succeeds.

        Raises:
            OSError: The file system has no atomic put-if-absent operation.
        """
        self._files.mkdirs(target._path.getParent())
        source_uri = self._files.resolvePath(self._path).toUri()
        if source_uri.getScheme() in EXCLUSIVE_RENAME_SCHEMES:
            return self._files.rename(self._path, target._path)
        if source_uri.getScheme() != "file":
            raise OSError(
                f"{source_uri.getScheme()}: can't let just one of several writers create a file"
            )
        # Use a hard link, because a POSIX rename would overwrite an existing target.
        target_dir = self._files.resolvePath(target._path.getParent()).toUri().getPath()
        try:
            os.link(source_uri.getPath(), f"{target_dir}/{target._path.getName()}")
        except FileExistsError:
            return False
        return True

    def remove(self) -> None:
        """Recursively delete the file or directory."""
        self._files.delete(self._path, True)


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of `df`'s input files exceeds the threshold. Streams count as having no files."""
    input_files = [] if df.isStreaming else df.inputFiles()
    sizes = (SharedPath(df.sparkSession, unquote(file)).size() for file in input_files)
    return any(running_total > threshold_bytes for running_total in accumulate(sizes))
