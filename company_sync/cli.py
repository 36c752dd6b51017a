"""The command line: ``python -m company_sync <command>``."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from company_sync.models.folders import ModelFolder
from company_sync.operators.balances import LOT_STOCK, STOCK
from company_sync.plans import rejections, repairs
from company_sync.plans.edits import propagate_edits
from company_sync.plans.live import sync_databases
from company_sync.plans.notices import dispatch_notices, make_per_row_transport
from company_sync.plans.polling import Timer, keep_in_step
from company_sync.plans.refresh import refresh_destination
from company_sync.plans.run import run_sync
from company_sync.plans.screening import Screening
from company_sync.queries.catalogue import QUERIES
from company_sync.session import build_session
from company_sync.settings import (
    PAUSE_SECONDS,
    POLL_INTERVAL_SECONDS,
    ResetPolicy,
    StockMode,
    SyncSettings,
)
from company_sync.sources.company import Company, Transaction
from company_sync.sources.database import Database
from company_sync.sources.extracts import DESTINATION_CODE, SOURCE_CODE, Extracts
from company_sync.sources.loading import LoadedCompanies, load_extracts
from company_sync.sources.scratch import Scratch
from company_sync.sources.store import Store
from company_sync.streaming.sync import start_sync

REPAIR_COMMANDS: dict[str, Callable[[Screening, Transaction], DataFrame]] = {
    "stock": lambda job, changes: repairs.rebuild_stock(changes, STOCK),
    "lot-stock": lambda job, changes: repairs.rebuild_stock(changes, LOT_STOCK),
    "serials": lambda job, changes: repairs.backfill_serials(
        job.source, changes, job.scratch
    ),
    "delivery-links": lambda job, changes: repairs.backfill_delivery_links(
        job.source, changes, job.settings
    ),
    "order-lines": lambda job, changes: repairs.refresh_order_lines(
        job.source, changes, job.scratch
    ),
    "edits": lambda job, changes: propagate_edits(
        job.source, changes, job.settings, job.scratch
    ),
    "ledger": rejections.clean_ledger,
}
MODELS = ("customer_match_model", "quantity_anomalies", "outflow_forecast")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(build_session(), arguments)


def sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the new, valid delivery notes into the store, once."""
    result = run_sync(
        _load_source(spark, arguments), _store(spark, arguments), _settings(arguments)
    )
    print(json.dumps(asdict(result)))


def sync_live(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the new, valid delivery notes from one ERP database into the other, once."""
    source, destination = (
        Database(spark, **json.loads(file.read_text()))
        for file in (arguments.source, arguments.destination)
    )
    print(json.dumps(asdict(sync_databases(source, destination, _settings(arguments)))))


def watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep the store in step with a whole run on a timer, which also retries rejected notes and resets the ledger."""
    polls = keep_in_step(
        lambda: _load_source(spark, arguments),
        _store(spark, arguments),
        _settings(arguments),
        Timer(arguments.poll_seconds, arguments.retry_seconds),
        arguments.masters
        and (lambda: Extracts(spark, arguments.masters).company(DESTINATION_CODE)),
    )
    for poll in polls:
        print(json.dumps(asdict(poll), default=str), flush=True)
        if arguments.once:
            if poll.result is None:
                raise SystemExit("the poll failed")
            return


def follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Do a run for just the notes whose delivery links arrive in the source's extracts."""
    feed = Extracts(spark, arguments.source)
    start_sync(
        feed.stream(SOURCE_CODE, "delivery_link"),
        lambda: _load_source(spark, arguments),
        _store(spark, arguments),
        _settings(arguments),
        headers=feed.stream(SOURCE_CODE, "doc_header"),
        poll_seconds=None if arguments.once else arguments.poll_seconds,
        retry_seconds=arguments.retry_seconds,
    ).awaitTermination()


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Take a newer extract of the destination into the store."""
    print(
        json.dumps(
            {
                "imports_not_in_extract": refresh_destination(
                    _store(spark, arguments), arguments.extracts
                )
            }
        )
    )


def dispatch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Offer the store's undelivered notices to a function that sends them."""
    transport = make_per_row_transport(pkgutil.resolve_name(arguments.send))
    print(
        json.dumps(
            asdict(
                dispatch_notices(
                    Store(spark, arguments.store), transport, datetime.now()
                )
            )
        )
    )


def expired(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the files and folders of the store that only old versions need, for a retention job to delete."""
    for path in Store(spark, arguments.store).expired_paths(
        datetime.now() - timedelta(hours=arguments.keep_hours)
    ):
        print(path)


def model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score with the model in a folder, training it first if there is none, and print how well it does."""
    _write_or_show(
        QUERIES[arguments.name](
            spark, arguments.extracts, _settings(arguments), arguments.folder
        ),
        arguments,
    )
    print(json.dumps(ModelFolder(spark, arguments.folder).latest_report()))


def repair(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Repair what runs leave behind in the store."""
    with Scratch(spark) as scratch, _store(
        spark, arguments
    ).transaction() as transaction:
        screening = Screening(
            _load_source(spark, arguments),
            transaction.before,
            _settings(arguments),
            scratch,
        )
        _write_or_show(
            REPAIR_COMMANDS[arguments.what](screening, transaction), arguments
        )


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report, or try a job out, on a folder of extracts. Nothing is changed."""
    _write_or_show(
        QUERIES[arguments.name](spark, arguments.extracts, _settings(arguments)),
        arguments,
    )


def load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check a folder of extracts and store each company's datasets apart."""
    load_extracts(Extracts(spark, arguments.extracts), arguments.target)


def _build_parser() -> argparse.ArgumentParser:
    run, reset, source, store, base, layout, timer, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    run.add_argument(
        "--order-book",
        type=int,
        action="append",
        required=True,
        help="may be given several times",
    )
    run.add_argument(
        "--recipients", default="", help="addresses for notices, separated by ';'"
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    run.add_argument("--document-type", default=SyncSettings.document_type)
    run.add_argument(
        "--stock-mode",
        choices=[mode.value for mode in StockMode],
        default=SyncSettings.stock_mode,
    )
    reset.add_argument("--reset", choices=[policy.value for policy in ResetPolicy])
    source.add_argument(
        "--source", required=True, help="folder with the source's current extracts"
    )
    store.add_argument(
        "--store", required=True, help="folder for everything that the jobs publish"
    )
    base.add_argument(
        "--destination",
        required=True,
        help="folder with the destination as it was at the start",
    )
    layout.add_argument(
        "--loaded",
        action="store_true",
        help="source and destination were written by 'load'",
    )
    timer.add_argument("--poll-seconds", type=float, default=POLL_INTERVAL_SECONDS)
    timer.add_argument(
        "--retry-seconds",
        type=float,
        default=PAUSE_SECONDS,
        help="the pause after a failure",
    )
    timer.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    output.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="company-sync", description="Keep two companies' delivery notes in step."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(
            command=command, loaded=False, reset=SyncSettings.reset_policy
        )
        return added

    add(sync, source, base, store, layout, run, reset)
    options = add(sync_live, run, reset)
    for company in ("source", "destination"):
        options.add_argument(
            f"--{company}",
            type=Path,
            required=True,
            help="JSON file with 'url' and 'properties'",
        )
    options = add(watch, source, base, store, layout, run, reset, timer)
    options.add_argument(
        "--masters",
        help="folder with extracts that hold the destination's current master data",
    )
    add(follow, source, base, store, run, timer)
    add(refresh, base, store, layout).add_argument(
        "--extracts", required=True, help="must stay unchanged afterwards"
    )
    add(dispatch, store).add_argument(
        "--send", required=True, help="module:function, called with each notice"
    )
    add(expired, store).add_argument(
        "--keep-hours", type=float, default=24, help="longer than any job takes"
    )
    add(repair, source, base, store, layout, run, output).add_argument(
        "what", choices=REPAIR_COMMANDS
    )
    options = add(query, run, reset, output)
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("--extracts", required=True)
    options = add(model, run, output)
    options.add_argument("name", choices=MODELS)
    options.add_argument("--extracts", required=True)
    options.add_argument(
        "--folder", required=True, help="where the model and its reports are kept"
    )
    options = add(load)
    options.add_argument("--extracts", required=True)
    options.add_argument("--target", required=True, help="a new folder")
    return parser


def _settings(arguments: argparse.Namespace) -> SyncSettings:
    return SyncSettings(
        order_books=tuple(arguments.order_book),
        recipients=arguments.recipients,
        run_time=arguments.run_time,
        document_type=arguments.document_type,
        reset_policy=ResetPolicy(arguments.reset),
        stock_mode=StockMode(arguments.stock_mode),
    )


def _load_company(spark: SparkSession, folder: str, code: str, loaded: bool) -> Company:
    return (LoadedCompanies if loaded else Extracts)(spark, folder).company(code)


def _load_source(spark: SparkSession, arguments: argparse.Namespace) -> Company:
    return _load_company(spark, arguments.source, SOURCE_CODE, arguments.loaded)


def _store(spark: SparkSession, arguments: argparse.Namespace) -> Store:
    return Store(
        spark,
        arguments.store,
        _load_company(spark, arguments.destination, DESTINATION_CODE, arguments.loaded),
    )


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
