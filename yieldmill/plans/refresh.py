"""The daily refresh: run every load and transformation in dependency order.

Each load reads only the files that landed since its last run. Cumulative loads overwrite only the periods that receive
rows, and quarterly ratios are recomputed for those periods. Dimensions, stacked statements and dividend metrics are
fully rebuilt from stored tables, and only if their inputs have changed. If no files landed, no table is written.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldmill import schemas
from yieldmill.companies import register
from yieldmill.dividends import announcements, history, recovery, yields
from yieldmill.faults import LoadRejectedError
from yieldmill.files import Folder
from yieldmill.periods import FIRST_PERIOD, Period, backfill_cutoff
from yieldmill.prices.loads import load_quotes
from yieldmill.sources.pending import Load, load_arrivals, load_unseen
from yieldmill.sources.statements import BALANCE_SPEC, CASHFLOW_SPEC, StatementSpec
from yieldmill.statements import ratios, stacked, typed
from yieldmill.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables that accumulate rows across loads, so a new warehouse should inherit them. All others are rebuilt.
CUMULATIVE_TABLES = (
    schemas.BALANCE_SHEET,
    schemas.CASHFLOW_STATEMENT,
    schemas.STOCK_PRICES,
    schemas.DIVIDEND_ANNOUNCEMENTS,
    schemas.DIVIDEND_HISTORY,
)
REFRESHED_TABLES = (
    *CUMULATIVE_TABLES,
    schemas.COMPANY_INFO,
    schemas.INDUSTRY,
    schemas.COMPANY_INDUSTRY,
    schemas.INCOME_STATEMENT,
    schemas.BALANCE_SHEET_RAW,
    schemas.CASHFLOW_RAW,
    schemas.INCOME_RATIOS,
    schemas.DEBT_RATIOS,
    schemas.CASHFLOW_RATIO,
    schemas.DIVIDEND_YIELD,
    schemas.CONSISTENT_YIELD,
    schemas.FILL_DIVIDEND,
)

# Maps each job (a method of `RefreshJobs`) to its upstream jobs. Entries must be in topological order.
DEPENDENCIES = {
    "daily_prices_load": (),
    "balance_sheet_backfill": (),
    "listings_load": (),
    "cashflow_statement_load": (),
    "income_statement_load": (),
    "company_info_load": (),
    "industry_load": (),
    "announcements_load": (),
    "dividend_history_export": ("listings_load",),
    "balance_sheet_latest_load": ("balance_sheet_backfill",),
    "balance_sheet_raw_snapshot": (),
    "cashflow_raw_snapshot": (),
    "dividend_yield": ("dividend_history_export",),
    "company_industry": ("company_info_load", "industry_load"),
    "income_ratios": ("income_statement_load",),
    "fill_dividend": ("dividend_yield", "daily_prices_load"),
    "consistent_yield": ("dividend_yield",),
    "cashflow_ratio": ("balance_sheet_latest_load", "cashflow_statement_load"),
    "debt_ratios_backfill": ("balance_sheet_latest_load",),
    "debt_ratios_latest": ("balance_sheet_latest_load",),
}

SUCCEEDED = "succeeded"
REFUSED = "refused"
FAILED = "failed"
BLOCKED = "blocked"
SKIPPED = "skipped"


class RefreshFailed(Exception):
    """Raised if any job failed, once the others have finished. Rerun the refresh to retry the remaining jobs."""


@dataclass(frozen=True)
class RefreshJobs:
    """The jobs for one run date. They read documents from `landing_dir`, and everything else from the warehouse."""

    warehouse: Warehouse
    landing_dir: str
    run_date: date

    def company_info_load(self) -> None:
        self._on_new_pages(
            schemas.DIRECTORY_PAGES, "companies", register.update_companies
        )

    def industry_load(self) -> None:
        self._on_new_pages(
            schemas.DIRECTORY_PAGES, "industries", register.update_industries
        )

    def listings_load(self) -> None:
        self._on_new_pages(schemas.DIRECTORY_PAGES, "listing", register.update_listings)

    def company_industry(self) -> None:
        sources = schemas.COMPANY_INFO, schemas.INDUSTRY
        self._follow(schemas.COMPANY_INDUSTRY, sources, register.store_company_industry)

    def balance_sheet_backfill(self) -> None:
        self._upsert_statements(
            BALANCE_SPEC, FIRST_PERIOD, backfill_cutoff(self.run_date)
        )

    def balance_sheet_latest_load(self) -> None:
        self._upsert_statements(BALANCE_SPEC, self._latest, self._latest)

    def cashflow_statement_load(self) -> None:
        self._upsert_statements(CASHFLOW_SPEC, FIRST_PERIOD, self._latest)

    def income_statement_load(self) -> None:
        self._restack(schemas.INCOME_STATEMENT, "income")

    def balance_sheet_raw_snapshot(self) -> None:
        self._restack(schemas.BALANCE_SHEET_RAW, BALANCE_SPEC.kind)

    def cashflow_raw_snapshot(self) -> None:
        self._restack(schemas.CASHFLOW_RAW, CASHFLOW_SPEC.kind)

    def income_ratios(self) -> None:
        self._follow(
            schemas.INCOME_RATIOS,
            [schemas.INCOME_STATEMENT],
            ratios.store_income_ratios,
        )

    def debt_ratios_backfill(self) -> None:
        ratios.store_debt_ratios(self.warehouse, None, backfill_cutoff(self.run_date))

    def debt_ratios_latest(self) -> None:
        ratios.store_debt_ratios(self.warehouse, self._latest, self._latest)

    def cashflow_ratio(self) -> None:
        ratios.store_cashflow_ratio(self.warehouse)

    def daily_prices_load(self) -> None:
        def load(files: DataFrame) -> None:
            load_unseen(
                files,
                self.warehouse[schemas.LOADED_QUOTE_FILES],
                partial(load_quotes, self.warehouse),
            )

        self._on_new_files(schemas.QUOTE_FILES, schemas.STOCK_PRICES.name, load)

    def announcements_load(self) -> None:
        self._on_new_pages(
            schemas.DIVIDEND_PAGES, "announcements", announcements.load_announcements
        )

    def dividend_history_export(self) -> None:
        def load(pages: DataFrame) -> None:
            history.export_history(self.warehouse, pages)
            history.load_exports(self.warehouse)

        self._on_new_files(schemas.DIVIDEND_PAGES, schemas.DIVIDEND_HISTORY.name, load)

    def dividend_yield(self) -> None:
        self._follow(
            schemas.DIVIDEND_YIELD,
            [schemas.DIVIDEND_HISTORY],
            yields.store_dividend_yield,
        )

    def consistent_yield(self) -> None:
        store = partial(
            yields.store_consistent_yield,
            yields=self._yields,
            last_year=self.run_date.year,
        )
        self._follow(
            schemas.CONSISTENT_YIELD,
            [schemas.DIVIDEND_YIELD],
            store,
            scope=str(self.run_date.year),
        )

    def fill_dividend(self) -> None:
        store = partial(recovery.store_fill_dividend, events=self._yields)
        self._follow(
            schemas.FILL_DIVIDEND, [schemas.DIVIDEND_YIELD, schemas.STOCK_PRICES], store
        )

    def _on_new_files(self, source: schemas.TableSpec, scope: str, load: Load) -> None:
        load_arrivals(self.warehouse, self.landing_dir, source, scope, load)

    def _on_new_pages(
        self, source: schemas.TableSpec, kind: str, load: Callable
    ) -> None:
        def load_new(pages: DataFrame) -> None:
            tracking_table = self.warehouse[schemas.LOADED_PAGES]
            load_unseen(
                pages.where(col("kind") == kind),
                tracking_table,
                partial(load, self.warehouse),
                scope=kind,
            )

        self._on_new_files(source, kind, load_new)

    def _restack(self, target: schemas.TableSpec, kind: str) -> None:
        # The filing season drops from 2 to 1 in April and returns to 2 in May, so it alone can't identify a new range.
        season = Period.in_season(self.run_date)
        load = partial(
            stacked.restack,
            self.warehouse,
            kind=kind,
            target=target,
            first=FIRST_PERIOD,
            last=season,
        )
        self._on_new_files(
            schemas.STATEMENT_PAGES,
            f"{target.name} to {season.code} after {self._latest.code}",
            load,
        )

    def _upsert_statements(
        self, form: StatementSpec, first: Period, last: Period
    ) -> None:
        load = partial(
            typed.load_statements, self.warehouse, form=form, first=first, last=last
        )
        self._on_new_files(
            schemas.STATEMENT_PAGES,
            f"{form.table.name} {first.code} to {last.code}",
            load,
        )

    def _follow(
        self,
        target: schemas.TableSpec,
        sources: Collection[schemas.TableSpec],
        store: Callable,
        scope: str = "all",
    ) -> None:
        """Recompute the target table unless its sources are unchanged since it was last computed."""
        with self.warehouse[target].catching_up(
            scope, *(self.warehouse[spec] for spec in sources)
        ) as changed:
            if changed is None or changed:
                store(self.warehouse)

    @property
    def _yields(self) -> DataFrame:
        return self.warehouse[schemas.DIVIDEND_YIELD].read()

    @property
    def _latest(self) -> Period:
        return Period.last_finished(self.run_date)


class RunJournal:
    """Records the outcome of each job attempt in a run as small JSON files under `<warehouse>/runs/<run>/<job>`."""

    def __init__(self, warehouse: Warehouse, run: str):
        self._spark = warehouse.spark
        self._path = f"{warehouse.path}/runs/{run}"

    def attempts(self, job: str) -> list[dict]:
        folder = Folder(self._spark, f"{self._path}/{job}")
        return [folder.read_json(name) for name in folder.names()]

    def record(self, job: str, **metadata: object) -> None:
        folder = Folder(self._spark, f"{self._path}/{job}")
        folder.write_json(f"{len(folder.names()):04d}.json", {"job": job, **metadata})


def resolve_dependencies(*jobs: str) -> set[str]:
    """Return the given jobs and their transitive dependencies."""
    return set(jobs).union(*(resolve_dependencies(*DEPENDENCIES[job]) for job in jobs))


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    run_date: date,
    only: Collection[str] | None = None,
    run: str | None = None,
    concurrency: int = 8,
) -> dict[str, str]:
    """Run all jobs, or those listed in `only`, and return the outcome of each.

    Calls with the same `run` id (the run date by default) resume that run: a job that already succeeded is skipped
    unless an upstream job has rerun since. A rejected or failed job blocks only its downstream jobs. Independent
    jobs share the cluster, up to `concurrency` at a time.
    """
    selected_jobs = set(DEPENDENCIES if only is None else only)
    if unknown := selected_jobs - DEPENDENCIES.keys():
        raise ValueError(f"Unknown jobs: {', '.join(sorted(unknown))}")
    for spec in REFRESHED_TABLES if only is None else ():
        warehouse.ensure_table(spec)
    jobs = RefreshJobs(warehouse, landing_dir, run_date)
    journal = RunJournal(warehouse, run or run_date.isoformat())
    futures: dict[str, Future[str]] = {}

    def run_when_ready(name: str) -> str:
        dependencies_met = {
            futures[upstream].result() for upstream in DEPENDENCIES[name]
        } <= {SUCCEEDED, SKIPPED}
        if name not in selected_jobs:
            return SKIPPED if dependencies_met else BLOCKED
        if dependencies_met:
            return _attempt(journal, name, getattr(jobs, name))
        journal.record(name, outcome=BLOCKED)
        return BLOCKED

    with ThreadPoolExecutor(concurrency) as pool:
        for name in DEPENDENCIES:
            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(run_when_ready), name
            )
    outcomes = {
        name: future.result()
        for name, future in futures.items()
        if name in selected_jobs
    }
    if failed := [name for name, outcome in outcomes.items() if outcome == FAILED]:
        raise RefreshFailed(
            "; ".join(
                f"{name}: {journal.attempts(name)[-1]['message']}" for name in failed
            )
        )
    return outcomes


def _attempt(journal: RunJournal, name: str, job: Callable[[], None]) -> str:
    """Run a job unless it has already succeeded since the latest attempts of its upstream jobs."""
    inputs = {
        upstream: len(journal.attempts(upstream)) for upstream in DEPENDENCIES[name]
    }
    if any(
        attempt["outcome"] == SUCCEEDED and attempt["inputs"] == inputs
        for attempt in journal.attempts(name)
    ):
        return SKIPPED
    start_time = time.monotonic()
    outcome = SUCCEEDED
    message = None
    try:
        job()
    except LoadRejectedError as rejection:
        log.error("%s was refused: %s", name, rejection)
        outcome, message = REFUSED, str(rejection)
    except Exception as error:
        log.exception("%s failed", name)
        outcome, message = FAILED, str(error)
    journal.record(
        name,
        outcome=outcome,
        message=message,
        inputs=inputs,
        seconds=round(time.monotonic() - start_time, 3),
    )
    return outcome
