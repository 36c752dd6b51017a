"""Forecast monthly outflow per article from the preceding months.

An article's *level* is its exponentially smoothed monthly rate of outbound movements times its
geometric mean quantity, which is robust to outliers such as a hundredfold typo. Absolute error is
minimized by the median, which is below the level for slow-moving articles and above it for
fast-moving ones. The level is therefore scaled by a factor per activity band, fitted by backtesting
on each month of the history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from company_sync.functions.quantities import TOTAL_TYPE, is_outbound, coalesce_zero
from company_sync.models.folders import ModelFolder
from company_sync.sources.scratch import Scratch

# Weight of each month relative to the next, used for both the outbound movement rate and the band factors.
MONTHLY_DECAY = 0.8

# Decimal sums don't depend on summation order, so the same input always produces the same model.
EXACT_DECIMAL_TYPE = "decimal(38,9)"


def monthly_exits(lines: DataFrame, month: date) -> DataFrame:
    """Aggregate outbound movement counts and quantities by article and ``months_ago``, relative to `month`."""
    months_ago = (
        (month.year - F.year("fecha_mov")) * 12 + month.month - F.month("fecha_mov")
    )
    return (
        lines.filter(is_outbound())
        .dropna(subset=["cod_articu", "fecha_mov"])
        .groupBy("cod_articu", months_ago.alias("months_ago"))
        .agg(
            F.count("*").alias("n_exits"),
            F.sum("cantidad").alias("quantity"),
            F.sum(F.log("cantidad").cast(EXACT_DECIMAL_TYPE)).alias("log_quantity"),
        )
    )


def fit_outflow(monthly_totals: DataFrame) -> DataFrame:
    """Fit a ``factor`` per ``band`` on all months before the target month, weighting recent months most."""
    # The factor that minimizes absolute error is the median of actual / level, weighted by level.
    ratio = F.exp(F.round(F.log(F.col("quantity") / F.col("level")), 2))
    weight = F.col("level") * F.pow(F.lit(MONTHLY_DECAY), "months_ago")
    window = Window.partitionBy("band")
    return (
        _compute_smoothed_levels(monthly_totals)
        .filter("months_ago > 0 AND level > 0")
        .groupBy("band", coalesce_zero(ratio).alias("factor"))
        .agg(F.sum(weight.cast(EXACT_DECIMAL_TYPE)).alias("weight"))
        .withColumn(
            "past_half",
            2 * F.sum("weight").over(window.orderBy("factor"))
            >= F.sum("weight").over(window),
        )
        .filter("past_half")
        .groupBy("band")
        .agg(F.min("factor").alias("factor"))
    )


def forecast_outflow(
    lines: DataFrame, month: date, scratch: Scratch, folder: ModelFolder
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``previous`` month's outflow per article with prior outbound movements.

    Factors are loaded from the model store, or fitted if none exist; levels are always recomputed for
    `month`. The total absolute errors of the forecast and of a naive previous-month baseline are
    recorded in the store.
    """
    monthly_totals = scratch.keep(monthly_exits(lines, month), "monthly_exits")
    # Safe to broadcast: bands are powers of two, so there are fewer than a hundred.
    factors = F.broadcast(folder.model(lambda: fit_outflow(monthly_totals)))
    forecasts = (
        _compute_smoothed_levels(monthly_totals)
        .filter("months_ago = 0")
        .join(factors, "band", "left")
        .selectExpr(
            "cod_articu",
            "level * coalesce(factor, 1) AS forecast",
            "previous",
            "quantity AS actual",
        )
    )
    forecasts = scratch.keep(forecasts, "forecasts")
    errors = F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.expr(
        "sum(abs(double(previous) - actual))"
    )
    folder.record(forecasts.agg(*errors).toDF("forecast_error", "previous_month_error"))
    return forecasts


def _compute_smoothed_levels(monthly_totals: DataFrame) -> DataFrame:
    """Compute the ``level`` and ``band`` per article and month, using only earlier months.

    Covers each month after the article's first, through the target month. Rows also include the
    month's own ``quantity`` and the ``previous`` month's.
    """
    history = monthly_totals.filter("months_ago >= 0")
    first_months = history.groupBy("cod_articu").agg(F.max("months_ago").alias("first"))
    month_spine = first_months.withColumn(
        "months_ago", F.explode(F.sequence(F.lit(0), "first"))
    )
    window = Window.partitionBy("cod_articu").orderBy(F.desc("months_ago"))

    def sum_preceding(value: Column | str) -> Column:
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    decay = F.pow(F.lit(MONTHLY_DECAY), "months_ago")
    rate = coalesce_zero(
        F.try_divide(
            (1 - MONTHLY_DECAY) * sum_preceding(F.col("n_exits") * decay),
            MONTHLY_DECAY * decay,
        )
    )
    geometric_mean_quantity = F.exp(
        sum_preceding("log_quantity") / sum_preceding("n_exits")
    )
    return (
        month_spine.join(history, ["cod_articu", "months_ago"], "left")
        .withColumn("quantity", coalesce_zero("quantity").cast(TOTAL_TYPE))
        .withColumn("level", rate * geometric_mean_quantity)
        .withColumn("band", F.floor(F.log2(F.greatest(rate, F.lit(0.125)))))
        .withColumn("previous", F.lag("quantity").over(window))
        .filter("months_ago < first")
    )
