"""End-to-end tests of the CLI commands, run in the order an operator would use them."""

import json

from company_sync import Extracts, Store
from company_sync.cli import main
from tests.support import Companies, to_multiset


def test_load_sync_follow_and_repair(spark, tmp_path, capsys):
    extracts_path = Companies().with_masters().note(1).write(tmp_path / "extracts")
    loaded_path = str(tmp_path / "loaded")
    store_path = str(tmp_path / "store")
    run_args = [
        "--store",
        store_path,
        "--order-book",
        "105",
        "--run-time",
        "2024-06-01T14:05",
    ]

    main(["load", "--extracts", extracts_path, "--target", loaded_path])
    main(
        [
            "sync",
            "--loaded",
            "--source",
            loaded_path,
            "--destination",
            loaded_path,
            *run_args,
        ]
    )
    assert json.loads(capsys.readouterr().out)["documents"]["valid"] == 1

    Companies().note(2).write(extracts_path)
    main(
        [
            "follow",
            "--once",
            "--retry-seconds",
            "0",
            "--source",
            extracts_path,
            "--destination",
            extracts_path,
            *run_args,
        ]
    )
    main(
        [
            "repair",
            "stock",
            "--source",
            extracts_path,
            "--destination",
            extracts_path,
            *run_args,
        ]
    )
    assert "keep" in capsys.readouterr().out

    snapshot = Store(
        spark, store_path, Extracts(spark, extracts_path).company("A")
    ).snapshot()
    assert snapshot["doc_header"].count() == 2 and to_multiset(
        snapshot["stock"]
    ) == to_multiset([("NUT", "01", -4)])


def test_watch_keeps_store_in_sync(spark, tmp_path, capsys):
    source_path = (
        Companies()
        .with_masters()
        .link(1)
        .note(2, article="WASHER")
        .write(tmp_path / "source")
    )
    destination_path = (
        Companies()
        .with_masters()
        .add("A", "error_ledger", n_comp="stale")
        .write(tmp_path / "day-one")
    )
    masters_path = Companies().with_masters().write(tmp_path / "masters")
    store_path = str(tmp_path / "store")
    path_args = ["--destination", destination_path, "--store", store_path]

    def run_cli(*args):
        main(args)
        return json.loads(capsys.readouterr().out)

    watch_args = [
        "watch",
        "--once",
        "--source",
        source_path,
        *path_args,
        "--masters",
        masters_path,
        "--order-book",
        "105",
    ]
    first_result = run_cli(
        *watch_args, "--reset", "daily", "--recipients", "stock@example.invalid"
    )["result"]
    assert first_result["was_reset"] and first_result["documents"] == {
        "valid": 0,
        "rejected_new": 1,
        "rejected_known": 0,
    }

    Companies().note(1, linked=False).write(source_path)
    Companies().add("A", "article", cod_articu="WASHER").write(masters_path)
    assert run_cli(*watch_args)["result"]["documents"]["valid"] == 2

    assert run_cli("refresh", *path_args, "--extracts", masters_path) == {
        "imports_not_in_extract": 2
    }
    assert run_cli("dispatch", "--store", store_path, "--send", "builtins:repr") == {
        "n_offered": 1,
        "n_delivered": 1,
    }
    main(["expired", "--store", store_path, "--keep-hours", "0"])
    assert f"{store_path}/versions/0000000001.json" in capsys.readouterr().out.split()
    assert to_multiset(
        Store(spark, store_path).snapshot()["error_ledger"].select("n_comp")
    ) == to_multiset([("R2",)])


def test_model_prints_error_metrics(spark, tangle_folder, tmp_path, capsys):
    main(
        [
            "model",
            "outflow_forecast",
            "--extracts",
            tangle_folder,
            "--folder",
            str(tmp_path),
            "--order-book",
            "105",
        ]
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1]).keys() == {
        "forecast_error",
        "previous_month_error",
    }


def test_query_writes_result_to_parquet(spark, tmp_path):
    extracts_path = Companies().note(1).write(tmp_path / "extracts")
    output_path = str(tmp_path / "pending")
    main(
        [
            "query",
            "pending_documents",
            "--extracts",
            extracts_path,
            "--order-book",
            "105",
            "--output",
            output_path,
        ]
    )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [("RE", "00000001", 1, "R1", "REM", "No")]
    )
