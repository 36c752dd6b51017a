"""Tests for model accuracy on held-out data, reproducibility and persistence."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from company_sync.models import customers, outflow, quantities
from company_sync.models.folders import ModelFolder
from company_sync.queries.models import (
    customer_match_model,
    outflow_forecast,
    quantity_anomalies,
)
from company_sync.queries.trial import Sandbox
from tests.support import Companies, to_multiset

MAY_FIRST = date(2024, 5, 1)


def test_customer_model_matches_holdout_pairs_and_can_be_reloaded(
    spark, samples, tmp_path
):
    sandbox = Sandbox(spark, str(samples / "sf0.1"))
    source = sandbox.source
    destination = sandbox.destination
    scratch = sandbox.scratch
    model_store = ModelFolder(spark, tmp_path)
    predictions = customers.match_customers(
        source, destination, sandbox.settings, scratch, model_store
    ).collect()

    assert all(
        (row.score is None) == (row.a_cod_client is None) and 0 <= (row.score or 0) <= 1
        for row in predictions
    )
    known_pairs = to_multiset(
        customers.find_known_pairs(source, destination, sandbox.settings)
    )
    codes_with_names = {
        row.cod_client for row in destination["customer"].dropna().collect()
    }
    holdout_pairs = {
        (b, a) for b, a in known_pairs if b[-1] in "13579" and a in codes_with_names
    }
    is_correct = [
        row[:2] in holdout_pairs
        for row in predictions
        if row.b_cod_client in dict(holdout_pairs)
    ]
    assert len(is_correct) >= 20 and sum(is_correct) >= 0.9 * len(is_correct)
    assert spark.read.parquet(f"{tmp_path}/report").first()[:2] == (
        len(is_correct),
        sum(is_correct),
    )

    saved_model = customers.MatchModel.from_table(
        spark.read.parquet(f"{tmp_path}/model")
    )
    names = customers.CustomerNames(source, destination, scratch)
    training_pairs = [pair for pair in known_pairs if pair[0][-1] not in "13579"]
    training_pairs = spark.createDataFrame(
        training_pairs, "b_cod_client string, a_cod_client string"
    )
    assert customers.MatchModel.fit(training_pairs, names, scratch) == saved_model
    rescored_df = customers.predict_matches(
        customers.find_unmatched_customers(source, destination),
        names,
        saved_model,
        scratch,
    )
    assert to_multiset(rescored_df) == to_multiset(predictions)


def test_customer_model_predicts_no_matches_without_training_data(spark, tmp_path):
    companies = Companies().add(
        "A", "customer", cod_client="A1", razon_soci="TALLER UNO"
    )
    for code, name in [
        ("B1", "Taller Uno"),
        ("B1", "Taller Uno"),
        ("B2", "..."),
        ("B3", None),
        (None, "Sin código"),
    ]:
        companies.add("B", "customer", cod_client=code, razon_soci=name)
    assert to_multiset(
        customer_match_model(spark, companies.write(tmp_path))
    ) == to_multiset([("B1", None, None), ("B2", None, None)])


def test_customer_model_returns_one_row_per_named_unmatched_customer(
    spark, tangle_folder
):
    codes = sorted(
        row.b_cod_client for row in customer_match_model(spark, tangle_folder).collect()
    )
    assert codes == ["B4", "B5", "B6", "B8"]


def test_forecast_beats_previous_month_baseline(spark, samples, scratch, tmp_path):
    lines_df = Sandbox(spark, str(samples / "sf0.1")).source["doc_line"]
    model_store = ModelFolder(spark, tmp_path)
    rows = outflow.forecast_outflow(lines_df, MAY_FIRST, scratch, model_store).collect()

    forecast_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    baseline_error = float(sum(abs(row.previous - row.actual) for row in rows))
    assert len(rows) >= 1000 and forecast_error < 0.85 * baseline_error
    assert tuple(model_store.latest_report().values()) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_forecast_model_ignores_future_outflows_and_row_order(spark, samples):
    lines_df = Sandbox(spark, str(samples / "sf0.01")).source["doc_line"]
    history_df = lines_df.filter(
        F.col("fecha_mov").cast("date") < MAY_FIRST
    ).repartition(7)
    models = [
        sorted(outflow.fit_outflow(outflow.monthly_exits(df, MAY_FIRST)).collect())
        for df in (lines_df, history_df)
    ]
    assert models[0] == models[1]


def test_forecast_factors_use_all_months_and_are_uncapped(spark):
    outflows_sql = "VALUES ('NUT', 9, 1L, 1.0, 0.0), ('NUT', 8, 1L, 100.0, -99.0)"
    monthly_df = spark.sql(outflows_sql).toDF(
        "cod_articu", "months_ago", "n_exits", "quantity", "log_quantity"
    )
    assert max(
        row.factor for row in outflow.fit_outflow(monthly_df).collect()
    ) == pytest.approx(500, rel=0.01)


def test_training_examples_cover_every_name_of_known_pair(spark, tmp_path):
    companies = Companies()
    for company, name in [("B", "Uno"), ("B", "Dos"), ("A", "Tres"), ("A", "Cuatro")]:
        companies.add(company, "customer", cod_client=company, razon_soci=name)
    sandbox = Sandbox(spark, companies.write(tmp_path))
    names = customers.CustomerNames(
        sandbox.source, sandbox.destination, sandbox.scratch
    )
    examples_df = names.of_pairs(
        spark.sql("SELECT 'B' AS b_cod_client, 'A' AS a_cod_client")
    )
    assert to_multiset(examples_df.select("b.whole", "a.whole")) == to_multiset(
        [("dos", "cuatro"), ("uno", "cuatro"), ("dos", "tres")]
    )


@pytest.mark.parametrize(
    ("query", "owner", "training"),
    [
        (customer_match_model, customers.MatchModel, "fit"),
        (quantity_anomalies, quantities, "fit_quantities"),
        (outflow_forecast, outflow, "fit_outflow"),
    ],
)
def test_new_session_scores_with_saved_model(
    spark, samples, tmp_path, monkeypatch, query, owner, training
):
    extracts_path = str(samples / "sf0.01")
    first_result = to_multiset(query(spark, extracts_path, model_folder=str(tmp_path)))
    monkeypatch.delattr(owner, training)
    assert (
        first_result
        and to_multiset(
            query(spark.newSession(), extracts_path, model_folder=str(tmp_path))
        )
        == first_result
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 2


def test_forecast_handles_edge_case_rows(spark, tangle, tangle_folder):
    lines = [
        line
        for line in tangle.trimmed("B")["doc_line"]
        if None not in (line["cod_articu"], line["fecha_mov"])
    ]
    outflows = [
        line
        for line in lines
        if (line["cantidad"] or 0) > 0 and line["tipo_mov"] != "E"
    ]

    def sum_outflow(article, month):
        return sum(
            row["cantidad"]
            for row in outflows
            if row["cod_articu"] == article and row["fecha_mov"].month == month
        )

    articles = {
        line["cod_articu"]
        for line in outflows
        if line["fecha_mov"] < datetime(2024, 5, 1)
    }
    result_df = outflow_forecast(spark, tangle_folder)
    expected = [
        (article, sum_outflow(article, 4), sum_outflow(article, 5))
        for article in articles
    ]
    assert to_multiset(
        result_df.select("cod_articu", "april", "actual")
    ) == to_multiset(expected)
    assert all(0 <= row.forecast < float("inf") for row in result_df.collect())
