"""The command line: run the daily refresh, a stream or a ready-made query, and look after stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from yieldmill import catalog
from yieldmill.operators.filters import filter_periods
from yieldmill.periods import Period
from yieldmill.plans.catch_up import catch_up
from yieldmill.plans.in_database import publish_new_quotes
from yieldmill.plans.refresh import (
    CUMULATIVE_TABLES,
    DEPENDENCIES,
    REFRESHED_TABLES,
    SKIPPED,
    SUCCEEDED,
    refresh,
)
from yieldmill.schemas import STOCK_PRICES
from yieldmill.session import build_session
from yieldmill.sinks.database import Database
from yieldmill.sources.tables import scan_table
from yieldmill.streaming import figures, loads
from yieldmill.streaming.landing import Feed
from yieldmill.warehouse import Warehouse, get_source_version

STREAMS = {
    job.__name__: job
    for job in (
        loads.daily_prices,
        loads.balance_sheets,
        loads.cashflow_statements,
        loads.announcements,
        loads.dividend_history,
        figures.cashflow_ratio,
        figures.dividend_recovery,
        figures.market_breadth,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yieldmill").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder or a warehouse, which it leaves unchanged."""
    query = catalog.queries()[args.name]
    dated = args.run_date and "run_date" in inspect.signature(query).parameters
    _write_or_show(
        query(
            build_session(), args.data, **({"run_date": args.run_date} if dated else {})
        ),
        args.output,
    )


def _refresh(args: argparse.Namespace) -> int:
    """Load the landed documents and recalculate all tables; run it again to resume after a stop."""
    warehouse = _open_warehouse(args)
    outcomes = refresh(
        warehouse, args.landing, args.run_date, only=args.jobs, run=args.run
    )
    for job, outcome in outcomes.items():
        print(f"{job:30}{outcome}")
    warehouse.row_counts(REFRESHED_TABLES).show(len(REFRESHED_TABLES), truncate=False)
    return int(not set(outcomes.values()) <= {SUCCEEDED, SKIPPED})


def _replay(args: argparse.Namespace) -> None:
    """Refresh once for each of several dates, with the archived documents that had been fetched by then."""
    totals = catch_up(_open_warehouse(args), args.landing, args.run_dates)
    totals.read().orderBy(*totals.spec.key).show(
        len(REFRESHED_TABLES) * len(args.run_dates), truncate=False
    )


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from a landing folder."""
    STREAMS[args.name](
        Feed(_open_warehouse(args), args.landing, args.interval, args.max_batch_bytes)
    ).awaitTermination()


def _table(args: argparse.Namespace) -> None:
    """Show a stored table, or copy it to plain Parquet."""
    _write_or_show(
        scan_table(build_session(), args.warehouse, catalog.tables()[args.name]),
        args.output,
    )


def _publish(args: argparse.Namespace) -> None:
    """Copy a stored table to a relational database: new quotes, one period, by key, or else by replacing all rows."""
    spark = build_session()
    spec = catalog.tables()[args.name]
    database = Database(spark, args.url)
    rows = scan_table(spark, args.warehouse, spec)
    if args.period:
        period = Period(*args.period)
        database.replace_period(filter_periods(rows, period, period), spec, period)
    elif spec is STOCK_PRICES:
        publish_new_quotes(
            database, rows.where(rows.record_date >= args.since) if args.since else rows
        )
    else:
        (database.publish if spec.key else database.reload)(rows, spec)


def _tidy(args: argparse.Namespace) -> None:
    """Merge each partition of a table into one folder, and print the folders that it no longer reads."""
    table = Warehouse(build_session(), args.warehouse)[catalog.tables()[args.name]]
    table.consolidate(max_folders=1)
    print(*table.unused_folders(), sep="\n")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    """The warehouse, started from those cumulative tables that the folder to inherit from has."""
    spark = build_session()
    offered = [
        spec
        for spec in CUMULATIVE_TABLES
        if args.inherit and get_source_version(spark, args.inherit, spec)
    ]
    if args.inherit and not offered:
        raise SystemExit(f"There is no table to inherit in {args.inherit}")
    return Warehouse(spark, args.warehouse).inherit(args.inherit, *offered)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yieldmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable, names: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help="one of: %(choices)s"
            )
        return added

    command(_list)
    query = command(_query, catalog.queries())
    run = command(_refresh)
    stream = command(_stream, STREAMS)
    table, publish, tidy = (
        command(function, catalog.tables()) for function in (_table, _publish, _tidy)
    )
    replay = command(_replay)
    for each in (run, replay, stream, table, publish, tidy):
        each.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
    for each in (run, replay, stream):
        each.add_argument(
            "--landing", required=True, help="data folder with the landed tables"
        )
        each.add_argument(
            "--inherit",
            help="data folder with the rows that a new warehouse starts from",
        )
    for each in (query, table):
        each.add_argument(
            "--output",
            help="new folder for the rows as Parquet; without it the first rows are shown",
        )
    query.add_argument("--data", required=True, help="data folder or warehouse to read")
    query.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="business date, for queries that depend on one",
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="business date, as YYYY-MM-DD",
    )
    run.add_argument(
        "--jobs",
        nargs="+",
        choices=DEPENDENCIES,
        metavar="JOB",
        help="only these of: %(choices)s",
    )
    run.add_argument(
        "--run", help="name under which progress is recorded; by default the run date"
    )
    replay.add_argument(
        "--run-dates",
        type=date.fromisoformat,
        nargs="+",
        required=True,
        help="the business dates",
    )
    stream.add_argument(
        "--interval",
        help="keep running at this pace, such as '5 minutes'; else stop when caught up",
    )
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        help="cut a backlog into batches of about this size",
    )
    publish.add_argument("--url", required=True, help="JDBC address of the database")
    publish.add_argument(
        "--period",
        type=int,
        nargs=2,
        metavar=("YEAR", "QUARTER"),
        help="replace just this period",
    )
    publish.add_argument(
        "--since",
        type=date.fromisoformat,
        help="of the quotes, offer only those from this date on",
    )
    return parser
