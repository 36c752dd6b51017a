"""Materialise intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from company_sync.sources.files import SharedPath


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="company-sync-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(Path(temp_dir.name).as_uri())
    return sc.getCheckpointDir()


class Scratch:
    """A unique scratch directory for one job's intermediate tables.

    A materialised table survives executor loss, gives later steps consistent values, and has a
    known size that Spark uses to decide whether to broadcast it. When used as a context manager,
    the directory is removed on exit.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self.spark = spark
        self._folder = f"{parent_dir or get_shared_dir(spark)}/job-{uuid.uuid4().hex}"

    def new_path(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{prefix}-{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialise `df` and read it back from storage, truncating its lineage."""
        return write_table(self.spark, df, self.new_path(prefix))[0]

    def keep_measured(
        self, df: DataFrame, prefix: str, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Materialise `df` like `keep`, and also return the aggregate `metric` observed during the write."""
        return write_table(self.spark, df, self.new_path(prefix), metric)

    def discard(self) -> None:
        """Delete the scratch directory. Tables materialised in it can no longer be read."""
        SharedPath(self.spark, self._folder).remove()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def write_table(
    spark: SparkSession, df: DataFrame, path: str, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Write `df` to a new Parquet directory; return the data read back and the observed value of `metric`."""
    metric_value = None
    if metric is None:
        df.write.parquet(path)
    else:
        observation = Observation()
        df.observe(observation, metric.alias("value")).write.parquet(path)
        metric_value = observation.get["value"]
    return spark.read.schema(df.schema).parquet(path), metric_value
