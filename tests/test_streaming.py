"""Test streaming jobs on small synthetic batches, including failures between the table and checkpoint commits."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import documents as made
from tests.support import at, table, collect_tuples
from yieldmill import schemas
from yieldmill.dividends.history import replace_histories
from yieldmill.streaming import figures, loads
from yieldmill.streaming.landing import Feed


class FailingFeed(Feed):
    """Stream context that fails right after each load, so the micro-batch is replayed on restart."""

    def start(self, name, df, load_batch):
        def load_and_fail(batch_df):
            load_batch(batch_df)
            raise InterruptedError("stopped")

        return super().start(name, df, load_and_fail)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Write rows to the landing directory, run a job with an injected failure, then resume it from its checkpoint."""

    def run_with_replay(job, spec, df):
        df.coalesce(1).write.mode("append").parquet(spec.path_in(tmp_path))
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(FailingFeed(warehouse, str(tmp_path))).awaitTermination()
        job(Feed(warehouse, str(tmp_path), max_batch_bytes=1)).awaitTermination()

    return run_with_replay


def test_replayed_quote_file_does_not_duplicate_rows_or_errors(
    spark, warehouse, deliver
):
    files = made.quote_files(
        spark, *(made.quotes(made.quote_line("a", close)) for close in "12")
    )
    for file_id in (1, 2):
        deliver(
            loads.daily_prices, schemas.QUOTE_FILES, files.where(f"file_id = {file_id}")
        )
    assert collect_tuples(warehouse[schemas.STOCK_PRICES].read(), "closing_price") == [
        (1,)
    ]
    assert collect_tuples(
        warehouse[schemas.ERROR_LOG].read(), "document_id", "reason"
    ) == [(2, "no_new_data")]


def test_late_arriving_older_page_updates_only_created_at(spark, warehouse, deliver):
    pages = made.statement_pages(
        spark, *(made.statement_html([made.CODE, "資產總計"], ["a", n]) for n in (1, 2))
    )
    for page_id in (2, 1):
        deliver(
            loads.balance_sheets,
            schemas.STATEMENT_PAGES,
            pages.where(f"page_id = {page_id}"),
        )
    assert collect_tuples(
        warehouse[schemas.BALANCE_SHEET].read(), "total_assets", "created_at"
    ) == [(2, at(1))]


def test_announcements_are_deduplicated(spark, warehouse, deliver):
    page = made.announcements_html(
        ("113年7月1日", "a"), ("113年7月1日", "a"), ("", "b")
    )
    deliver(
        loads.announcements,
        schemas.DIVIDEND_PAGES,
        made.dividend_pages(spark, "announcements", page, page),
    )
    assert collect_tuples(
        warehouse[schemas.DIVIDEND_ANNOUNCEMENTS].read(), "stock_code"
    ) == [("a",)]
    assert (
        collect_tuples(warehouse[schemas.ERROR_LOG].read(), "reason")
        == [("skipped_rows",)] * 2
    )


def test_only_newer_valid_crawl_replaces_history(spark, warehouse, deliver):
    history_table = warehouse[schemas.DIVIDEND_HISTORY]
    history_table.append(
        table(
            spark,
            schemas.DIVIDEND_HISTORY,
            [{"stock_code": "0050"}, {"stock_code": "kept"}],
        )
    )
    pages = made.dividend_pages(
        spark, "history", made.history("1"), made.history("2", "2"), made.history(None)
    )
    for batch_filter in ("page_id = 2", "page_id != 2"):
        deliver(
            loads.dividend_history, schemas.DIVIDEND_PAGES, pages.where(batch_filter)
        )
    rows = collect_tuples(history_table.read(), "stock_code", "rights_dividend_value")
    assert rows == [("0050", "2"), ("0050", "2"), ("kept", None)]


def test_small_crawl_batch_does_not_rewrite_existing_folders(spark, warehouse):
    history_table = warehouse[schemas.DIVIDEND_HISTORY]
    history_table.append(
        table(
            spark,
            schemas.DIVIDEND_HISTORY,
            [{"stock_code": str(n)} for n in range(1000)],
        )
    )
    previous_version = history_table.version()
    crawls = [{"stock_code": str(n), "body": made.history("1")} for n in range(10)]
    replace_histories(warehouse, made.dividend_pages(spark, "history", *crawls))
    assert previous_version.folders.keys() < history_table.version().folders.keys()
    assert dict(
        history_table.read().groupBy("rights_dividend_value").count().collect()
    ) == {None: 990, "1": 10}


def test_new_quotes_rewrite_only_affected_recovery_partitions(spark, warehouse):
    def apply_quotes(*days):
        quotes = [{"record_date": day, "highest_price": 10} for day in days]
        figures.fold_into_recovery(
            warehouse, table(spark, schemas.STOCK_PRICES, quotes, stock_code="a")
        )

    recovery_table = warehouse[schemas.DIVIDEND_RECOVERY]
    dividend_rows = [{"ex_dividend_date": date(y, 7, 1)} for y in range(2020, 2025)]
    recovery_table.append(
        table(
            spark,
            schemas.DIVIDEND_RECOVERY,
            dividend_rows,
            stock_code="a",
            pre_ex_dividend_close_price=10,
        )
    )
    apply_quotes(date(2020, 7, 1), date(2022, 7, 5), date(2023, 7, 1))
    previous_version = recovery_table.version().number
    apply_quotes(date(2024, 7, 2), date(2024, 7, 3))
    assert recovery_table.changed_since(previous_version) == {2024}


def test_cashflow_ratio_is_updated_when_balance_sheet_arrives(
    spark, warehouse, deliver
):
    def ingest_statement(spec, code, **amounts):
        deliver(
            figures.cashflow_ratio,
            spec,
            table(spark, spec, [amounts], stock_code=code, year=113, quarter=1),
        )
        return collect_tuples(
            warehouse[schemas.CASHFLOW_RATIO].read(),
            "stock_code",
            "current_liabilities",
            "cashflow_ratio",
        )

    assert ingest_statement(schemas.BALANCE_SHEET, "b", current_liabilities=2) == []
    assert ingest_statement(schemas.CASHFLOW_STATEMENT, "a", operating_cashflow=1) == [
        ("a", None, 0)
    ]
    assert ingest_statement(schemas.BALANCE_SHEET, "a", current_liabilities=4) == [
        ("a", 4, 25)
    ]
    assert ingest_statement(schemas.CASHFLOW_STATEMENT, "b", operating_cashflow=1) == [
        ("a", 4, 25),
        ("b", 2, 50),
    ]
    assert ingest_statement(schemas.BALANCE_SHEET, "a", current_liabilities=1) == [
        ("a", 1, 100),
        ("b", 2, 50),
    ]


def test_late_arriving_quotes_update_fill_result_and_trading_days(
    spark, warehouse, deliver
):
    def ingest_quote(code, day, high):
        quote = {
            "stock_code": code,
            "record_date": date(2024, 7, day),
            "highest_price": high,
        }
        deliver(
            figures.dividend_recovery,
            schemas.STOCK_PRICES,
            table(spark, schemas.STOCK_PRICES, [quote]),
        )
        return collect_tuples(
            warehouse[schemas.DIVIDEND_RECOVERY].read(), "fill_result", "trading_days"
        )

    dividend = {
        "stock_code": "a",
        "ex_dividend_date": date(2024, 7, 1),
        "pre_ex_dividend_close_price": 10,
    }
    warehouse[schemas.DIVIDEND_YIELD].append(
        table(spark, schemas.DIVIDEND_YIELD, [dividend] * 2)
    )
    assert ingest_quote("other", 2, 1) == [(None, None)]
    assert ingest_quote("a", 5, 11) == [(False, None)]
    assert ingest_quote("other", 8, 1) == [(True, 3)]
    assert ingest_quote("other", 3, 1) == [(True, 4)]
    assert ingest_quote("a", 2, 10) == [(True, 2)]


def test_conflicting_quotes_count_stock_as_both_rising_and_falling(
    spark, warehouse, deliver
):
    for sign, amount in (("plus", 5), ("minus", 3)):
        quote = {
            "stock_code": "a",
            "price_change_symbol": sign,
            "transaction_amount": amount,
        }
        quotes = table(
            spark,
            schemas.STOCK_PRICES,
            [quote, {"stock_code": "idle"}],
            record_date=date(2024, 7, 1),
        )
        deliver(figures.market_breadth, schemas.STOCK_PRICES, quotes)
    assert collect_tuples(warehouse[schemas.MARKET_BREADTH].read()) == [
        (date(2024, 7, 1), 2, 1, 1, 5)
    ]
