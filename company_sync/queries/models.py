"""Customer matching, anomaly detection and forecasting queries.

A query scores with the model in `model_folder`, training and saving one first if none exists. If `model_folder`
is omitted, the model is trained and saved to a new path in the shared folder. The path and metrics are logged.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from company_sync.models import customers, outflow, quantities
from company_sync.models.folders import ModelFolder
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.settings import SyncSettings


def customer_match_suggestions(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return destination customer names that differ only in spelling from an unmatched source name."""
    sandbox = Sandbox(spark, folder, settings)
    return customers.suggest_spelling_matches(
        sandbox.source, sandbox.destination, sandbox.scratch
    )


def customer_match_model(
    spark: SparkSession,
    folder: str,
    settings: SyncSettings = SANDBOX_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the best match for each unmatched source customer, training on delivery notes in both companies."""
    sandbox = Sandbox(spark, folder, settings)
    model_store = _folder(sandbox, model_folder, "customer_match")
    return customers.match_customers(
        sandbox.source, sandbox.destination, settings, sandbox.scratch, model_store
    )


def quantity_anomalies(
    spark: SparkSession,
    folder: str,
    settings: SyncSettings = SANDBOX_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Return pending lines whose quantity is an outlier relative to the destination's shipments of the article."""
    sandbox = Sandbox(spark, folder, settings)
    model_store = _folder(sandbox, model_folder, "quantities")
    anomalies = quantities.flag_quantity_anomalies(
        sandbox.plan.lines,
        sandbox.destination["doc_line"],
        sandbox.scratch,
        model_store,
    )
    return anomalies.select(
        "id_sta20", "n_comp", "cod_articu", "cantidad", "usual_quantity", "z"
    )


def outflow_forecast(
    spark: SparkSession,
    folder: str,
    settings: SyncSettings = SANDBOX_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Forecast the source's outflow per article for the last full month, using the preceding months.

    The result also includes the actual outflow, and the prior month's outflow in a column named after that month.
    """
    sandbox = Sandbox(spark, folder, settings)
    month = (settings.run_time.date().replace(day=1) - timedelta(days=1)).replace(day=1)
    model_store = _folder(sandbox, model_folder, "outflow")
    forecasts = outflow.forecast_outflow(
        sandbox.source["doc_line"], month, sandbox.scratch, model_store
    )
    return forecasts.withColumnRenamed(
        "previous", f"{month - timedelta(days=1):%B}".lower()
    )


def _folder(sandbox: Sandbox, model_folder: str | None, label: str) -> ModelFolder:
    return ModelFolder(
        sandbox.scratch.spark, model_folder or sandbox.scratch.new_path(label)
    )
