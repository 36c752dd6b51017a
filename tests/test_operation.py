"""Tests for routine operations: destination refresh, edit propagation, polling and notification dispatch."""

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import islice

import pytest

from company_sync import (
    ResetPolicy,
    Timer,
    dispatch_notices,
    keep_in_step,
    refresh_destination,
    run_sync,
)
from company_sync.plans.edits import propagate_edits
from company_sync.plans.notices import (
    DispatchResult,
    get_delivery_status,
    make_per_row_transport,
)
from company_sync.plans.refresh import NumberCollision
from company_sync.plans.run import CHANGED_DATASETS
from company_sync.queries.trial import Sandbox
from company_sync.sources.schemas import ERP_SCHEMAS
from tests.support import Companies, to_multiset, collect_datasets, internal_key
from tests.test_examples import add_header, add_movement


def snapshot_to_extract(snapshot):
    """Build the extract the destination would produce after applying every published change in the snapshot."""
    companies = Companies()
    for dataset, rows in collect_datasets(snapshot, list(ERP_SCHEMAS)).items():
        companies.rows["A", dataset] = [
            dict(zip(ERP_SCHEMAS[dataset].names, row)) for row in rows.elements()
        ]
    return companies


def test_refresh_keeps_imports_exactly_once_whether_or_not_extract_contains_them(
    spark, tangle_folder, tmp_path
):
    sandbox = Sandbox(spark, tangle_folder)
    result = run_sync(sandbox.source, sandbox.store, sandbox.settings)
    datasets = [*CHANGED_DATASETS, "outbox", "run_log", "run_trace"]
    expected = collect_datasets(sandbox.store.snapshot(), datasets)

    assert (
        refresh_destination(sandbox.store, tangle_folder)
        == result.inserted["doc_header"]
    )
    assert collect_datasets(sandbox.store.snapshot(), datasets) == expected

    assert (
        refresh_destination(
            sandbox.store, snapshot_to_extract(sandbox.store.snapshot()).write(tmp_path)
        )
        == 0
    )
    assert collect_datasets(sandbox.store.snapshot(), datasets) == expected


def test_refresh_merges_destination_changes_and_rejects_number_collisions(
    spark, tmp_path
):
    initial_extract = (
        Companies().with_masters().note(1).add("A", "warehouse", cod_sucurs="closed")
    )
    sandbox = Sandbox(
        spark,
        initial_extract.add("A", "error_ledger", n_comp="old").write(
            tmp_path / "given"
        ),
    )
    run_sync(
        sandbox.source,
        sandbox.store,
        replace(sandbox.settings, reset_policy=ResetPolicy.DAILY),
    )

    for name, overrides in [
        ("number", {"id_sta14": 77}),
        ("id", internal_key(1, "FA")),
    ]:
        with pytest.raises(
            NumberCollision,
            match="00000001 has the number or id of the imported note R1",
        ):
            refresh_destination(
                sandbox.store,
                add_header(Companies(), "A", 1, n_comp=None, **overrides).write(
                    tmp_path / name
                ),
            )
    assert sandbox.store.snapshot().manifest.version == 1

    new_extract = add_movement(
        Companies().with_masters(),
        "A",
        "doc_line",
        50,
        id_sta20=1,
        tipo_mov="E",
        cantidad=10,
    )
    new_extract.add("A", "error_ledger", n_comp="old").add(
        "A", "error_ledger", n_comp="new"
    )
    assert (
        refresh_destination(sandbox.store, new_extract.write(tmp_path / "newer")) == 1
    )
    snapshot = sandbox.store.snapshot()
    assert to_multiset(
        snapshot["doc_line"].select("id_sta20", "cantidad")
    ) == to_multiset([(1, 10), (2, 2)])
    assert to_multiset(snapshot["stock"]) == to_multiset(
        [("NUT", "01", 8)]
    ) and to_multiset(snapshot["warehouse"]) == to_multiset([("01",)])
    assert to_multiset(snapshot["error_ledger"].select("n_comp")) == to_multiset(
        [("new",)]
    )


def test_edits_propagate_to_copies_and_stock_idempotently(spark, tmp_path):
    voided_at = datetime(2024, 5, 2)
    copy_key = internal_key(71, "RX")
    companies = (
        Companies()
        .with_masters()
        .note(1, quantity=5, fecha_anu=voided_at)
        .note(2, article="WASHER")
    )
    companies.note(3).note(4, quantity=9, linked=False).note(5)
    add_movement(companies, "B", "lot_line", 1, n_partida="L2", cantidad=5)
    for article in ("NUT", "NUT", "WASHER"):
        add_movement(companies, "B", "serial_line", 1, cod_articu=article, n_serie="S2")
    add_header(companies, "A", 71, n_comp="R1", importe_to=3, **copy_key)
    add_movement(
        companies, "A", "doc_line", 71, cod_articu="BOLT", cantidad=2, **copy_key
    )
    add_movement(
        companies,
        "A",
        "lot_line",
        71,
        cod_articu="BOLT",
        n_partida="L1",
        cantidad=2,
        **copy_key,
    )
    add_movement(companies, "A", "serial_line", 71, n_serie="S1", **copy_key)
    for number in (2, 3, 4):
        add_movement(
            add_header(companies, "A", number), "A", "doc_line", number, cantidad=2
        )
    companies.add("A", "stock", cod_articu="BOLT", cod_deposi="01", cant_stock=-2)
    for article, lot in [("BOLT", "L1"), ("NUT", "L2"), ("NUT", "L3")]:
        companies.add(
            "A",
            "lot_stock",
            cod_articu=article,
            cod_deposi="01",
            n_partida=lot,
            cantidad=40,
        )
    sandbox = Sandbox(spark, companies.write(tmp_path))

    reports = []
    for _ in range(2):
        with sandbox.store.transaction() as transaction:
            reports.append(
                to_multiset(
                    propagate_edits(
                        sandbox.source, transaction, sandbox.settings, sandbox.scratch
                    )
                )
            )

    unapplied_edit = (1, "R2", "REM", False, "RE", "00000002", None, None, 1, 0)
    applied_edit = (1, "R1", "REM", True, "RX", "00000071", None, voided_at, 1, -3)
    assert reports == [
        to_multiset([applied_edit, unapplied_edit]),
        to_multiset([unapplied_edit]),
    ]
    snapshot = sandbox.store.snapshot()
    assert (
        snapshot.manifest.version == 1
        and snapshot["doc_header"].count() == snapshot["doc_line"].count() == 4
    )
    new_line_df = (
        snapshot["doc_line"]
        .filter("tcomp_in_s = 'RX'")
        .select("id_sta20", "id_sta14", "id_sta11", "cantidad")
    )
    assert to_multiset(new_line_df) == to_multiset([(1004, 71, 7, 5)])
    assert to_multiset(
        snapshot["serial_line"].select("ncomp_in_s", "n_serie")
    ) == to_multiset([("00000071", "S2")])
    assert to_multiset(
        snapshot["delivery_link"].select("tcomp_in_s", "ncomp_in_s")
    ) == to_multiset([("RX", "00000071")])
    assert to_multiset(snapshot["stock"]) == to_multiset(
        [("NUT", "01", -11), ("BOLT", "01", 0)]
    )
    assert to_multiset(
        snapshot["lot_stock"].select("n_partida", "cantidad")
    ) == to_multiset([("L1", 0), ("L2", -5), ("L3", 40)])


def test_polling_continues_after_failure_and_resets_ledger_once(spark, tmp_path):
    sandbox = Sandbox(
        spark, Companies().with_masters().note(1, article="WASHER").write(tmp_path)
    )
    clock_times = [datetime(2024, 6, 1, 23, 53)]
    timer = Timer(
        now=lambda: clock_times[-1],
        sleep=lambda seconds: clock_times.append(
            clock_times[-1] + timedelta(seconds=seconds)
        ),
    )

    def open_flaky_source():
        if len(clock_times) == 2:
            raise OSError("source unreachable")
        return sandbox.source

    settings = replace(
        sandbox.settings,
        recipients="stock@example.invalid",
        reset_policy=ResetPolicy.AT_MIDNIGHT,
    )
    polls = list(
        islice(keep_in_step(open_flaky_source, sandbox.store, settings, timer), 4)
    )

    outcomes = [
        (f"{poll.time:%H:%M}", poll.result and poll.result.was_reset) for poll in polls
    ]
    assert outcomes == [
        ("23:53", False),
        ("23:54", None),
        ("00:00", True),
        ("00:01", False),
    ]
    notices_df = sandbox.store.snapshot()["outbox"].select("run_time", "n_comp")
    assert to_multiset(notices_df) == to_multiset(zip(clock_times, ["R1", None, "R1"]))


def test_dispatch_retries_only_failed_notices(spark, tmp_path):
    sandbox = Sandbox(spark, Companies().note(1).write(tmp_path / "extracts"))
    sandbox.publish("error_ledger")
    mailbox_path = tmp_path / "mailbox"
    outage_path = tmp_path / "outage"
    dispatch_times = [datetime(2024, 6, 1, hour) for hour in (15, 16, 17)]

    def send(notice):
        if notice.recipient == outage_path.read_text():
            raise ConnectionError("made-up outage")
        with mailbox_path.open("a") as mailbox_file:
            mailbox_file.write(f"{notice.notice_id}\n")

    dispatch_results = []
    for dispatch_time, unreachable_recipient in zip(
        dispatch_times, ["ventas@example.invalid", "", ""]
    ):
        outage_path.write_text(unreachable_recipient)
        dispatch_results.append(
            dispatch_notices(sandbox.store, make_per_row_transport(send), dispatch_time)
        )

    assert dispatch_results == [
        DispatchResult(2, 1),
        DispatchResult(1, 1),
        DispatchResult(0, 0),
    ]
    status_rows = (
        get_delivery_status(sandbox.store.snapshot()).orderBy("recipient").collect()
    )
    assert [(row.n_attempts, row.sent_at) for row in status_rows] == [
        (1, dispatch_times[0]),
        (2, dispatch_times[1]),
    ]
    assert mailbox_path.read_text().split() == [row.notice_id for row in status_rows]
