"""Flag outbound quantities that look mistyped, before they distort the destination's stock.

Typing errors are multiplicative rather than additive, so quantities are modelled as log-normal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import is_outbound
from company_sync.models.folders import ModelFolder
from company_sync.operators.joins import lookup
from company_sync.sources.scratch import Scratch

MIN_OUTBOUND_MOVEMENTS = 10
Z_SCORE_THRESHOLD = 3.0


def fit_quantities(lines: DataFrame) -> DataFrame:
    """Compute the ``log_mean`` and ``log_deviation`` of outbound quantities per article.

    Articles with too few outbound movements or a constant quantity are excluded.
    """
    return (
        lines.filter(is_outbound() & F.isnotnull("cod_articu"))
        .groupBy("cod_articu")
        .agg(
            F.avg(F.log("cantidad")).alias("log_mean"),
            F.stddev_samp(F.log("cantidad")).alias("log_deviation"),
            F.count("*").alias("n_exits"),
            (F.min("cantidad") < F.max("cantidad")).alias("varies"),
        )
        .filter((F.col("n_exits") >= MIN_OUTBOUND_MOVEMENTS) & F.col("varies"))
        .drop("varies")
    )


def unusual_exits(
    lines: DataFrame, article_stats: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return outbound lines with an absolute z-score of at least `threshold`, adding ``usual_quantity`` and ``z``."""
    z_score = F.try_divide(
        F.log("cantidad") - F.col("log_mean"), F.col("log_deviation")
    )
    return (
        lookup(lines.filter(is_outbound()), article_stats, ["cod_articu"])
        .withColumns({"usual_quantity": F.exp("log_mean"), "z": z_score})
        .filter(F.abs("z") >= threshold)
    )


def flag_quantity_anomalies(
    lines: DataFrame, history: DataFrame, scratch: Scratch, folder: ModelFolder
) -> DataFrame:
    """Run `unusual_exits` with the stored model, fitting it on `history` first if none exists."""
    anomalies = scratch.keep(
        unusual_exits(lines, folder.model(lambda: fit_quantities(history))),
        "unusual_exits",
    )
    folder.record(
        anomalies.agg(
            F.count("*").alias("n_flagged"),
            F.count_distinct("cod_articu").alias("n_articles"),
        )
    )
    return anomalies
