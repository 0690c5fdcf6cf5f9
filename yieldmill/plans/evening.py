"""The evening run: ingest the day's quotes and identify newly filled ex-dividend gaps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from yieldmill.dividends.recovery import newly_filled
from yieldmill.dividends.yields import store_dividend_yield
from yieldmill.plans.refresh import RunJournal
from yieldmill.prices.loads import load_quotes
from yieldmill.schemas import FILL_DIVIDEND, LOADED_QUOTE_FILES, STOCK_PRICES
from yieldmill.session import checkpoint
from yieldmill.sources.pending import load_unseen
from yieldmill.warehouse import Warehouse


def evening_run(warehouse: Warehouse, files: DataFrame, run_id: str) -> DataFrame:
    """Load the new quote files, reload `dividend_yield` and `fill_dividend`, and return the latter with `newly_filled`.

    The flag is relative to the price table version recorded when `run_id` (e.g. the date) first started. A retry
    after an interruption therefore flags the same dividends, and the next evening's run doesn't flag them again.
    """
    journal = RunJournal(warehouse, run_id)
    if not journal.attempts("evening_run"):
        journal.record(
            "evening_run", prices_version=warehouse[STOCK_PRICES].version().number
        )
    load_unseen(files, warehouse[LOADED_QUOTE_FILES], partial(load_quotes, warehouse))
    previous_prices, new_prices = warehouse[STOCK_PRICES].read_around(
        journal.attempts("evening_run")[0]["prices_version"]
    )
    results = checkpoint(
        newly_filled(
            store_dividend_yield(warehouse).read(), previous_prices, new_prices
        )
    )
    warehouse[FILL_DIVIDEND].reload(results)
    return results
