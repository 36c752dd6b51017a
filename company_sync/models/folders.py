"""Persist a model and its evaluation metrics between runs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.sources.files import SharedPath

logger = logging.getLogger(__name__)


class ModelFolder:
    """Storage backed by the Parquet tables ``<path>/model`` and ``<path>/report``. Use a new path to retrain."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def model(self, train_fn: Callable[[], DataFrame]) -> DataFrame:
        """Load the stored model, first calling `train_fn` and saving its result if none exists."""
        if not SharedPath(self.spark, f"{self.path}/model/_SUCCESS").exists():
            train_fn().write.parquet(f"{self.path}/model")
            logger.info("stored a new model in %s", self.path)
        return self.spark.read.parquet(f"{self.path}/model")

    def record(self, metrics: DataFrame) -> None:
        """Append one row of metrics to the report table and log it."""
        metrics.withColumn("measured_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(f"{self.path}/report")
        logger.info("the model in %s measures %s", self.path, self.latest_report())

    def latest_report(self) -> dict[str, object]:
        """Return the most recently recorded metrics."""
        reports = self.spark.read.parquet(f"{self.path}/report")
        return (
            reports.orderBy(F.desc("measured_at")).drop("measured_at").first().asDict()
        )
