"""The command line. Each command is one job for a scheduler to call; the exit status says whether it worked."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tallybook import catalog
from tallybook.audits import differences
from tallybook.ledger.books import LedgerBooks, SourceBooks, open_books
from tallybook.ledger.bucketed import open_ledger, store_by_subscription
from tallybook.ledger.profiles import user_profiles
from tallybook.metrics.ranges import RangeSummary
from tallybook.periods import Calendar
from tallybook.plans import daily_refresh, exports, stores
from tallybook.plans.controls import read_controls
from tallybook.plans.inputs import (
    DatabaseInput,
    ExtractInput,
    LedgerInput,
    LedgerSqlInput,
    ReportInput,
)
from tallybook.plans.kpi_document import replace_kpi_document
from tallybook.plans.order_store import OrderStore
from tallybook.rosters.search_index import SearchIndex
from tallybook.rules import Rules
from tallybook.session import build_session
from tallybook.sources.database import DatabaseSettings
from tallybook.sources.extract import Extract
from tallybook.sources.ledger_folder import FolderLoad
from tallybook.storage import formats
from tallybook.storage.publishing import Publisher
from tallybook.storage.scratch import work_scope
from tallybook.storage.tables import Table, VersionedFolder
from tallybook.streaming.changes import (
    HourlyChangeStream,
    OrderUpsertStream,
    PeriodKpiStream,
)
from tallybook.streaming.lapses import TrialLapseStream
from tallybook.streaming.orders import DailyRevenueStream, TrialConversionStream
from tallybook.streaming.saved_ledgers import SavedLedgerStream
from tallybook.streaming.subscribers import ActiveChurnStream

log = logging.getLogger("tallybook")

_OPTIONS = {
    "--data": {"help": "folder with the source tables, as <table>.parquet"},
    "--ledger": {"help": "the table of a stored ledger, or a saved ledger file"},
    "--output": {"help": "folder to write to"},
    "--report-date": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; by default the business's today",
    },
    "--history-start": {
        "type": date.fromisoformat,
        "help": "the first day of series by day or by month end",
    },
    "--rules": {"help": "TOML file that overrides business rules"},
    "--format": {"choices": list(formats.WRITERS), "default": "parquet"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--dry-run": {
        "action": "store_true",
        "help": "check the settings and write nothing",
    },
    "--retry-delay": {
        "type": float,
        "default": 300,
        "help": "seconds to wait before a retry",
    },
    "--config": {"help": "TOML file with the connection settings"},
    "--include-personal": {
        "action": "store_true",
        "help": "keep the raw export's personal columns",
    },
    "--since": {"type": date.fromisoformat, "help": "the first report date"},
    "--buckets": {
        "type": int,
        "help": "lay the ledger out by subscription, in so many buckets",
    },
    "--range": {
        "type": date.fromisoformat,
        "nargs": 2,
        "action": "append",
        "metavar": ("FIRST", "LAST"),
    },
    "--landing": {"help": "folder in which new files appear"},
    "--extracted-at": {
        "type": datetime.fromisoformat,
        "help": "the UTC time at which the source tables were taken",
    },
    "--files-per-batch": {"type": int},
    "--interval": {"help": "such as '1 minute'; without it, catch up and stop"},
}

_STREAMS = {
    "daily-revenue": lambda args: DailyRevenueStream(_books(args), args.output),
    "trial-conversions": lambda args: TrialConversionStream(
        build_session(), args.output, _rules(args)
    ),
    "trial-lapses": lambda args: TrialLapseStream(_books(args), args.output),
    "order-upsert": lambda args: OrderUpsertStream(
        _books(args).source_orders, args.output
    ),
    "period-kpis": lambda args: PeriodKpiStream(_books(args), args.output),
    "active-churn": lambda args: ActiveChurnStream(
        _books(args), _extracted_at(args), args.output
    ),
    "hourly-changes": lambda args: HourlyChangeStream(
        build_session(), args.output, _rules(args)
    ),
    "saved-ledgers": lambda args: SavedLedgerStream(build_session(), args.output),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        with work_scope():
            return args.run(args) or 0
    except (OSError, ValueError) as problem:
        log.error("%s", problem)
        return 2


def refresh(args: argparse.Namespace) -> int:
    """Build and publish all daily reports, rosters, snapshots and exports, from tables, a database or a ledger."""
    spark = build_session()
    settings = daily_refresh.RefreshSettings(
        _report_input(args),
        args.output,
        _report_date(args),
        _rules(args),
        retry_delay_seconds=args.retry_delay,
    )
    if args.dry_run:
        daily_refresh.validate_settings(spark, settings)
        log.info("the settings are usable: %s", settings)
        return 0
    outcome = daily_refresh.refresh(spark, settings)
    if outcome is daily_refresh.Outcome.PUBLISHED:
        daily_refresh.read_output(spark, args.output, daily_refresh.SUMMARY).show(
            vertical=True
        )
    return int(outcome.is_failure)


def controls(args: argparse.Namespace) -> None:
    """Show the control totals of the daily runs, the latest first."""
    totals = read_controls(build_session(), args.output)
    totals.orderBy(totals["run_no"].desc(), "control").show(args.rows, truncate=False)


def query(args: argparse.Namespace) -> None:
    """Run one ready-made query, and show its first rows or write all of them."""
    rows = _run_query(args)
    if args.output is None:
        rows.show(args.rows, truncate=False)
        return
    with VersionedFolder(rows.sparkSession, args.output).new_version() as folder:
        formats.WRITERS[args.format](rows, folder)
    print(folder)


def list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in catalog.queries().items():
        print(f"{name:30}{_docstring_summary(function)}")


def extract(args: argparse.Namespace) -> None:
    """Reload from a database: the result of the configured SQL file, or else all nine source tables."""
    settings = DatabaseSettings.from_file(args.config)
    if settings.sql_file:
        print(
            *stores.reload_from_database(
                build_session(), settings, args.output
            ).current()
        )
    else:
        print(stores.extract_from_database(build_session(), settings, args.output))


def export(args: argparse.Namespace) -> None:
    """Replace the raw CSV export, the drill-down lists or the KPI document, and print where its files are."""
    books = _books(args)
    if args.name == "raw":
        print(
            exports.replace_raw_export(
                books,
                Extract(books.spark, args.data),
                args.output,
                args.include_personal,
            )
        )
    elif args.name == "drilldowns":
        print(exports.replace_drilldowns(books, args.output))
    else:
        print(replace_kpi_document(books, args.output))


def merge_changes(args: argparse.Namespace) -> None:
    """Merge the order changes into the stored orders, which start as the extract's."""
    tables = Extract(build_session(), args.data)
    store = OrderStore(tables.spark, f"{args.output}/orders")
    if not store.exists():
        store.reload(tables["billing_orders"])
    store.merge(tables["order_changes"])


def diff_orders(args: argparse.Namespace) -> None:
    """List the orders in which a new extract differs from the stored ones, and show what makes up the gaps."""
    spark = build_session()
    store = OrderStore(spark, f"{args.output}/orders")
    if not store.exists():
        raise FileNotFoundError(f"no orders are stored in {args.output}")
    found = differences.order_differences(
        store.read(), Extract(spark, args.data)["billing_orders"], _rules(args)
    )
    table = Table(spark, f"{args.output}/order_diff", found.schema)
    table.replace(found)
    differences.summarize_differences(table.read()).show(args.rows, truncate=False)


def superseded(args: argparse.Namespace) -> None:
    """Print the folders of a table, or of the daily reports, that nothing reads any more."""
    for owner in (VersionedFolder, Publisher):
        for folder in owner(build_session(), args.output).superseded():
            print(folder)


def store_ledger(args: argparse.Namespace) -> None:
    """Replace the stored order ledger, laid out by order month or in buckets by subscription."""
    books = _books(args)
    ledger = books.ledger_with_profiles(user_profiles(Extract(books.spark, args.data)))
    if args.buckets is None:
        stores.store_ledger(ledger, args.output)
    else:
        rows = LedgerBooks(ledger.drop("ever_paid"), books.calendar, books.rules)
        store_by_subscription(rows, f"{args.output}/ledger", args.buckets)


def load_ledgers(args: argparse.Namespace) -> None:
    """Replace the stored ledger with a folder of saved CSV files in any layouts, and quarantine broken records."""
    FolderLoad(build_session(), f"{args.output}/ledger").replace(args.folder)


def ledger_kpis(args: argparse.Namespace) -> None:
    """Rebuild the main period KPIs from a ledger file, without the source tables."""
    books = open_ledger(
        build_session(),
        args.ledger,
        Calendar(_report_date(args)),
        _rules(args),
        args.format,
    )
    stores.store_main_kpis(books, args.output).read().show()


def uniques(args: argparse.Namespace) -> None:
    """Count distinct users and subscriptions in ranges of days from a stored summary, which --data renews first."""
    summary = RangeSummary(build_session(), f"{args.output}/range_summary")
    if args.data:
        summary.replace(_books(args))
    counts = summary.count(map(tuple, args.range or ()), _rules(args).segments)
    counts.orderBy("first_day", "last_day", "segment").show(args.rows, truncate=False)


def index_roster(args: argparse.Namespace) -> None:
    """Store a roster with an index for searching it."""
    SearchIndex(build_session(), f"{args.output}/{args.name}_index").replace(
        _run_query(args)
    )


def search(args: argparse.Namespace) -> None:
    """Show the rows of an indexed roster that contain some terms."""
    SearchIndex(build_session(), f"{args.output}/{args.name}_index").search(
        args.terms
    ).show(args.rows, truncate=False)


def snapshots(args: argparse.Namespace) -> None:
    """Regenerate this year's month-start snapshots."""
    stores.regenerate_snapshots(_books(args), args.output)


def clear_snapshots(args: argparse.Namespace) -> None:
    """Empty the snapshot table and leave other outputs alone."""
    stores.snapshot_table(build_session(), args.output).clear()


def freeze_month(args: argparse.Namespace) -> None:
    """Add this month's snapshot to the frozen history, unless it is there."""
    stores.freeze_month(_books(args), args.output)


def backfill(args: argparse.Namespace) -> None:
    """Recompute the KPI history for a range of report dates."""
    stores.backfill_kpis(_books(args), args.since, args.output)


def stream(args: argparse.Namespace) -> None:
    """Keep stored tables current from Parquet files that land in a folder."""
    job = _STREAMS[args.name](args)
    if args.interval is None:
        job.catch_up(args.landing, files_per_batch=args.files_per_batch)
    else:
        job.start(
            args.landing, files_per_batch=args.files_per_batch, interval=args.interval
        ).awaitTermination()


def _run_query(args: argparse.Namespace) -> DataFrame:
    function = catalog.queries()[args.name]
    days = {"today": _report_date(args), "history_start": args.history_start}
    dated = {
        name: day
        for name, day in days.items()
        if day and name in inspect.signature(function).parameters
    }
    return function(build_session(), args.data, **dated)


def _rules(args: argparse.Namespace) -> Rules:
    return Rules.from_file(args.rules) if args.rules else Rules()


def _report_date(args: argparse.Namespace) -> date:
    return args.report_date or datetime.now(ZoneInfo(_rules(args).time_zone)).date()


def _books(args: argparse.Namespace) -> SourceBooks:
    if args.data is None:
        raise ValueError("this job needs the source tables; give --data")
    return open_books(build_session(), args.data, _report_date(args), _rules(args))


def _extracted_at(args: argparse.Namespace) -> datetime:
    if args.extracted_at is None or args.extracted_at.utcoffset():
        raise ValueError(
            "this job needs the time of the extract; give --extracted-at in UTC"
        )
    return args.extracted_at.replace(tzinfo=None)


def _report_input(args: argparse.Namespace) -> ReportInput:
    if args.config:
        database = DatabaseSettings.from_file(args.config)
        return (
            LedgerSqlInput(database) if database.sql_file else DatabaseInput(database)
        )
    return (
        LedgerInput(args.ledger, args.format)
        if args.ledger
        else ExtractInput(args.data)
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybook", description="Subscription analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=_docstring_summary(run),
            description=_docstring_summary(run),
        )
        added.set_defaults(run=run, rules=None, report_date=None, history_start=None)
        for option in (*required, *optional):
            added.add_argument(option, required=option in required, **_OPTIONS[option])
        return added

    dated = ("--report-date", "--rules")
    refreshing = command(
        refresh, "--output", optional=[*dated, "--format", "--dry-run", "--retry-delay"]
    )
    one_input = refreshing.add_mutually_exclusive_group(required=True)
    for source in ("--data", "--config", "--ledger"):
        one_input.add_argument(source, **_OPTIONS[source])
    command(controls, "--output", optional=["--rows"])
    querying = command(
        query,
        "--data",
        optional=["--report-date", "--history-start", "--output", "--format", "--rows"],
    )
    querying.add_argument("name", choices=list(catalog.queries()), metavar="name")
    command(list_queries)
    command(extract, "--config", "--output")
    exporting = command(
        export, "--data", "--output", optional=[*dated, "--include-personal"]
    )
    exporting.add_argument("name", choices=["raw", "drilldowns", "kpis"])
    command(store_ledger, "--data", "--output", optional=[*dated, "--buckets"])
    command(load_ledgers, "--output").add_argument("folder")
    command(uniques, "--output", optional=["--data", "--range", "--rules", "--rows"])
    indexing = command(index_roster, "--data", "--output", optional=["--report-date"])
    searching = command(search, "--output", optional=["--rows"])
    for roster_command in (indexing, searching):
        roster_command.add_argument(
            "name", choices=list(catalog.queries("rosters")), metavar="roster"
        )
    searching.add_argument("terms", nargs="+")
    for job in (snapshots, freeze_month):
        command(job, "--data", "--output", optional=dated)
    command(ledger_kpis, "--output", optional=[*dated, "--format"]).add_argument(
        "ledger"
    )
    command(clear_snapshots, "--output")
    command(backfill, "--data", "--output", "--since", optional=dated)
    command(merge_changes, "--data", "--output")
    command(diff_orders, "--data", "--output", optional=["--rules", "--rows"])
    pacing = ("--files-per-batch", "--interval")
    streaming = command(
        stream,
        "--landing",
        "--output",
        optional=["--data", "--extracted-at", *dated, *pacing],
    )
    streaming.add_argument("name", choices=list(_STREAMS))
    command(superseded, "--output")
    return parser
