"""Physical plan properties that determine whether jobs scale to large, skewed data."""

import re

import pytest

from yieldmill import catalog, schemas
from yieldmill.dividends.recovery import fill_dividend
from yieldmill.dividends.yields import dividend_yield
from yieldmill.operators.joins import join_summary
from yieldmill.periods import Period
from yieldmill.sources.dividends import parse_history_crawls
from yieldmill.sources.statements import BALANCE_SPEC, parse_and_validate_tables
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.statements.typed import to_typed_rows

QUERIES = catalog.queries()

PER_STOCK_QUERIES = """
    adjusted_prices daily_price_to_book dividend_screen dividend_windows ex_date_event_study fill_dividend_sensitivity
    fill_rate_by_industry holding_irr industry_index max_drawdown monthly_price_bars open_dividends price_matrix
    rolling_price_stats stock_beta trading_gaps trailing_dividend_yield turnover_leaders
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PER_STOCK_QUERIES)
def test_query_preaggregates_quotes_and_avoids_cross_joins_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert re.search(
        r"Keys \[2\]: \[stock_code#\d+, record_date#\d+\]\n(.+\n)+\n\(\d+\) Exchange",
        plan,
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_recovery_prunes_price_scan_to_three_columns(spark, sample_dir, plan_of):
    history, prices = scan_tables(
        spark, sample_dir, schemas.DIVIDEND_HISTORY, schemas.STOCK_PRICES
    )
    plan = plan_of(fill_dividend(dividend_yield(history), prices))
    read_schemas = set(re.findall("ReadSchema: struct<(record_date.*)>", plan))
    assert read_schemas == {
        "record_date:date",
        "record_date:date,stock_code:string,highest_price:double",
    }


def test_event_study_has_no_broadcast_join_on_stock_code(spark, sample_dir, plan_of):
    study_df = QUERIES["ex_date_event_study"](spark, sample_dir)
    assert study_df.collect()
    join_keys = re.findall(r"\) BroadcastHashJoin.*\nLeft keys (.*)", plan_of(study_df))
    assert join_keys and not any("stock_code" in key for key in join_keys)


def test_page_filters_are_pushed_down_and_html_is_parsed_once(
    spark, sample_dir, plan_of
):
    pages = scan_table(spark, sample_dir, schemas.STATEMENT_PAGES)
    period = Period(113, 3)
    statement_plan = plan_of(
        to_typed_rows(
            parse_and_validate_tables(pages, BALANCE_SPEC, period, period), BALANCE_SPEC
        )
    )
    assert (
        re.search(r"PushedFilters: .*year,113.*", statement_plan)
        and "EqualTo(kind,balance)" in statement_plan
    )
    crawl_plan = plan_of(
        parse_history_crawls(
            scan_table(spark, sample_dir, schemas.DIVIDEND_PAGES)
        ).where("fault IS NULL")
    )
    for plan in (statement_plan, crawl_plan):
        assert plan.count("read_html(body") == 1
        assert not re.search("BatchEvalPython|Exchange", plan)


@pytest.fixture
def large_data_settings(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so small inputs trigger skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_join_summary_uses_skew_join_for_hot_key(spark, plan_of, large_data_settings):
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_fill_dividend_uses_skew_join_for_hot_key(
    spark, sample_dir, plan_of, large_data_settings
):
    events = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id < 0, 'a', 'b') AS stock_code",
        "date_add(DATE '2024-07-01', int(id < 0)) AS ex_dividend_date",
        "CAST(id AS decimal(10,2)) AS pre_ex_dividend_close_price",
    )
    result_df = fill_dividend(
        events, scan_table(spark, sample_dir, schemas.STOCK_PRICES)
    )
    assert len(result_df.collect()) == 20_000
    assert "skew=true" in plan_of(result_df)
