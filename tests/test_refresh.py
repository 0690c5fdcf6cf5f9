from datetime import date

import pytest

from tests import documents as made
from tests.support import table, collect_tuples
from yieldmill import cli, schemas
from yieldmill.faults import LoadRejectedError
from yieldmill.periods import DEFAULT_RUN_DATE
from yieldmill.plans.evening import evening_run
from yieldmill.plans.queries import full_refresh_run
from yieldmill.plans.refresh import (
    DEPENDENCIES,
    RefreshJobs,
    refresh,
)


def test_jobs_are_listed_in_topological_order():
    job_names = list(DEPENDENCIES)
    assert all(
        set(DEPENDENCIES[name]) <= set(job_names[:index])
        for index, name in enumerate(job_names)
    )
    assert set(job_names) == {
        name for name in vars(RefreshJobs) if not name.startswith("_")
    }


def test_job_reruns_after_upstream_refresh(sample_dir, warehouse):
    def run_jobs(*jobs):
        return refresh(warehouse, sample_dir, DEFAULT_RUN_DATE, only=jobs)

    assert run_jobs("company_industry") == {"company_industry": "succeeded"}
    assert run_jobs("company_industry") == {"company_industry": "skipped"}
    run_jobs("company_info_load", "industry_load")
    assert run_jobs("company_industry") == {"company_industry": "succeeded"}
    assert not warehouse[schemas.COMPANY_INDUSTRY].read().isEmpty()


def test_rejected_load_blocks_only_downstream_jobs(sample_dir, warehouse, monkeypatch):
    def reject_load(_):
        raise LoadRejectedError("too wide")

    monkeypatch.setattr(RefreshJobs, "income_statement_load", reject_load)
    expected = {
        "income_statement_load": "refused",
        "income_ratios": "blocked",
        "industry_load": "succeeded",
    }
    assert refresh(warehouse, sample_dir, DEFAULT_RUN_DATE, only=expected) == expected


def test_newly_filled_flags_are_stable_on_rerun_and_reset_on_next_evening_run(
    spark, warehouse
):
    highs = {
        "long ago": (29, 10),
        "on the last date": (31, 10),
        "tonight": (31, 9),
        "too_new": (31, 9),
    }
    quotes = [
        {"stock_code": code, "record_date": date(2024, 10, day), "highest_price": high}
        for code, (day, high) in highs.items()
    ]
    dividend_fields = {
        "rights_dividend_value": "1",
        "pre_ex_dividend_close_price": "10",
        "ex_dividend_date": "2024/10/28",
    }
    dividend_rows = [
        {"stock_code": code, "dropa": "", "dropb": "", **dividend_fields}
        for code in (*highs, "unpriced")
    ]
    warehouse[schemas.STOCK_PRICES].append(table(spark, schemas.STOCK_PRICES, quotes))
    warehouse[schemas.DIVIDEND_HISTORY].append(
        table(spark, schemas.DIVIDEND_HISTORY, dividend_rows)
    )
    # "too_new" recovers on the new latest trading date, so it doesn't count as filled yet.
    latest_day_file = {
        "record_date": date(2024, 11, 4),
        "body": made.quotes(made.quote_line("too_new", "10.00")),
    }
    files = made.quote_files(
        spark, made.quotes(made.quote_line("tonight", "10.00")), latest_day_file
    )
    for _ in range(2):
        assert collect_tuples(
            evening_run(warehouse, files, "first"),
            "stock_code",
            "fill_result",
            "newly_filled",
        ) == [
            ("long ago", True, False),
            ("on the last date", True, True),
            ("tonight", True, True),
            ("too_new", False, False),
            ("unpriced", None, False),
        ]
    next_day_file = {
        "file_id": 3,
        "record_date": date(2024, 11, 5),
        "body": made.quotes(made.quote_line("other")),
    }
    result_df = evening_run(
        warehouse, files.union(made.quote_files(spark, next_day_file)), "second"
    )
    assert collect_tuples(result_df.where("newly_filled"), "stock_code") == [
        ("too_new",)
    ]


def test_cli_refreshes_and_queries_warehouse(spark, sample_dir, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    path_args = [
        "--warehouse",
        warehouse_dir,
        "--landing",
        sample_dir,
        "--inherit",
        sample_dir,
    ]
    assert (
        cli.main(
            [
                "refresh",
                *path_args,
                "--run-date",
                "2024-11-29",
                "--jobs",
                "dividend_yield",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "table",
                "dividend_yield",
                "--warehouse",
                warehouse_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert cli.main(["query", "dividend_streaks", "--data", warehouse_dir]) == 0
    assert spark.read.parquet(output_dir).count() > 0
    assert "n_raises" in capsys.readouterr().out
