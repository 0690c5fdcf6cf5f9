"""Tests for the table loaders on small synthetic documents, some deliberately malformed."""

import json
from datetime import date

import pytest

from tests import documents as made
from tests.documents import CODE, NAME
from tests.support import at, collect_dicts, table, collect_tuples
from yieldmill import schemas
from yieldmill.companies import register
from yieldmill.companies.history import company_versions
from yieldmill.dividends import announcements, history
from yieldmill.faults import LoadRejectedError
from yieldmill.periods import Period
from yieldmill.sinks.csv_folder import CsvFolder
from yieldmill.sources.directory import parse_company_snapshots, parse_listings
from yieldmill.sources.documents import decode_documents, land_documents, read_documents
from yieldmill.sources.statements import BALANCE_SPEC, CASHFLOW_SPEC
from yieldmill.statements import stacked
from yieldmill.statements.audits import detect_header_drift, find_restatements
from yieldmill.statements.status import compute_fetch_status
from yieldmill.statements.typed import load_statements

PERIODS = Period(113, 2), Period(113, 3)


def get_logged_errors(warehouse):
    return collect_tuples(warehouse[schemas.ERROR_LOG].read(), "document_id", "reason")


def test_fallback_header_is_used_only_when_primary_is_missing(spark, warehouse):
    pages = made.statement_pages(
        spark,
        made.statement_html(
            [CODE, NAME, "負債總額", "負債總計", "負債總計"],
            ["both", "", "7", "--", "8"],
            ["", "x", "1"],
        ),
        made.statement_html([CODE, "負債總額"], ["other", "1,000.005"], ["short"]),
        made.statement_html(["負債總計"], ["3"]),
        "<table></table>",
        None,
    )
    balance_df = load_statements(warehouse, pages, BALANCE_SPEC, *PERIODS).read()
    assert collect_tuples(
        balance_df.selectExpr(
            "stock_code", "company_name", "string(total_liabilities)", "total_assets"
        )
    ) == [
        ("N/A", "N/A", "3.00", 0),
        ("both", None, "0.00", 0),
        ("other", "N/A", "1000.01", 0),
        ("short", "N/A", "0.00", 0),
    ]
    assert get_logged_errors(warehouse) == [
        (1, "skipped_rows"),
        (4, "no_table"),
        (5, "empty"),
    ]
    status_df = warehouse[schemas.status_table(schemas.BALANCE_SHEET)].read()
    assert collect_tuples(status_df, "quarter", "n_pages", "status", "n_rows") == [
        (2, 0, "failed", 0),
        (3, 5, "success", 1),
    ]


def test_upsert_keeps_latest_fetch_and_preserves_created_at_when_loaded_out_of_order(
    spark, warehouse
):
    existing_row = {
        "stock_code": "old",
        "year": 113,
        "quarter": 3,
        "total_assets": 9,
        "created_at": at(50),
    }
    warehouse[schemas.BALANCE_SHEET].append(
        table(spark, schemas.BALANCE_SHEET, [existing_row])
    )
    pages = made.statement_pages(
        spark,
        made.statement_html([CODE, "資產總計"], ["old", "1"], ["new", "1"]),
        made.statement_html([CODE, "資產總計"], ["new", "2"], ["new", "3"]),
    )
    for batch_filter in ("page_id = 2", "page_id = 1", "true"):
        balance_df = load_statements(
            warehouse, pages.where(batch_filter), BALANCE_SPEC, *PERIODS
        ).read()
    assert collect_tuples(balance_df, "stock_code", "total_assets", "created_at") == [
        ("new", 3, at(1)),
        ("old", 1, at(50)),
    ]


def test_cashflow_page_requires_all_nine_headers_in_any_order(spark, warehouse):
    headers = CASHFLOW_SPEC.required_headers
    row = ["a", "name", *range(1, 8)]
    pages = made.statement_html(headers[::-1], row[::-1]), made.statement_html(
        headers[:-2], ["b", *row[1:]]
    )
    cashflow_table = load_statements(
        warehouse,
        made.statement_pages(spark, *pages, kind="cashflow"),
        CASHFLOW_SPEC,
        *PERIODS,
    )
    assert collect_tuples(
        cashflow_table.read(),
        "stock_code",
        "operating_cashflow",
        "cash_beginning_of_period",
    ) == [("a", 1, 7)]
    (error,) = collect_dicts(warehouse[schemas.ERROR_LOG].read())
    assert error["missing_headers"] == ",".join(sorted(headers[-2:]))
    assert error["error_message"].endswith(error["missing_headers"])


def test_income_load_names_columns_after_union_and_rejects_wrong_column_count(
    spark, warehouse
):
    old_headers = [f"h{n}" for n in range(28)]
    new_headers = [*old_headers[:4], "new1", "new2", *old_headers[4:]]
    pages = made.statement_pages(
        spark,
        made.statement_html(new_headers, new_headers),
        {"quarter": 2, "body": made.statement_html(old_headers, old_headers)},
        made.statement_html([*new_headers, "surplus"], new_headers),
        kind="income",
    )
    income_table = stacked.load_income(warehouse, pages.where("page_id < 3"), *PERIODS)
    with pytest.raises(LoadRejectedError, match="31"):
        stacked.load_income(warehouse, pages, *PERIODS)
    columns = "quarter", "gross_profit", "basic_eps", "bio_assets_initial_gain"
    assert collect_tuples(income_table.read(), *columns) == [
        (2, "h4", "h27", None),
        (3, "h4", "h27", "new1"),
    ]


def test_raw_snapshot_accepts_arbitrary_header_text(spark, warehouse):
    headers = ["year", "YEAR", "a.b`c(d)${env:PATH}", "", "year"]
    pages = made.statement_pages(
        spark, made.statement_html(headers, ["1,000", "x,y", "", "4", "5", "6"])
    )
    snapshot = stacked.load_snapshot(
        warehouse, pages, "balance", schemas.BALANCE_SHEET_RAW, *PERIODS
    ).read()
    expected = [
        (1, "year", "1000"),
        (2, "YEAR", "x,y"),
        (3, "a.b`c(d)${env:PATH}", None),
        (4, "", "4"),
    ]
    assert (
        collect_tuples(
            stacked.unpivot_snapshot(snapshot), "column_no", "header", "cell"
        )
        == expected
    )


def test_header_drift_reports_renamed_header_as_two_rows(spark):
    pages = made.statement_pages(
        spark,
        {
            "quarter": 1,
            "body": made.statement_html(
                ["old", "", "old"], ["1,000", "", "x"], ["--", "", "2"]
            ),
        },
        {"quarter": 2, "body": made.statement_html(["", "o l d"], ["short"])},
        made.statement_html(["new"]),
        None,
    )
    assert collect_tuples(detect_header_drift(pages).drop("kind")) == [
        ("new", 1, 1133, 1133, 1, 1, 0, 0),
        ("old", 2, 1131, 1132, 1, 2, 1, 2),
    ]


def test_fetch_status_validates_headers_only_for_cashflow_pages(spark):
    page = made.statement_html([CODE], ["a"], [""])
    pages = made.statement_pages(
        spark,
        page,
        "",
        {"kind": "cashflow", "body": page},
        {"kind": "income", "year": 99},
    )
    assert collect_tuples(
        compute_fetch_status(pages, PERIODS[1], PERIODS[1]),
        "kind",
        "n_pages",
        "status",
        "n_rows",
    ) == [
        ("balance", 2, "success", 2),
        ("cashflow", 1, "failed", 0),
        ("income", 0, "failed", 0),
    ]


def test_finds_restatements_for_frequently_refetched_company(spark, many_partitions):
    amounts = ["5"] * 40 + ["--", "5", "0"] + ["0.004"] * 40 + ["7"]
    pages = made.statement_pages(
        spark,
        *(made.statement_html([CODE, "資產總計"], ["a", amount]) for amount in amounts),
    )
    existing_df = table(
        spark,
        schemas.BALANCE_SHEET,
        [{"stock_code": "a", "year": 113, "quarter": 3, "total_assets": 4}],
    )
    changes = collect_tuples(
        find_restatements(pages, existing_df), "page_id", "old_value", "new_value"
    )
    assert changes == [(1, 4, 5), (43, 5, 0), (84, 0, 7)]


def test_announcement_load_keeps_refetched_duplicates_and_is_idempotent_per_page(
    spark, warehouse
):
    page = made.announcements_html(("113年7月1日", "a"))
    other_pages = (
        made.announcements_html(("113年7月1日", "b"), width=14),
        made.announcements_html(width=14),
        "<p>busy",
    )
    pages = made.dividend_pages(spark, "announcements", page, page, *other_pages)
    for _ in range(2):
        result_df = announcements.load_announcements(warehouse, pages).read()
    assert (
        collect_tuples(
            result_df, "stock_code", "pre_ex_dividend_close_price", "detailed_info"
        )
        == [("a", "1000.50", "--")] * 2
    )
    assert get_logged_errors(warehouse) == [(3, "bad_width"), (5, "no_table")]


def test_invalid_announcements_are_quarantined(spark, warehouse):
    keys = [("113年2月29日", "a"), ("112年2月29日", "b"), ("113年2月29日", "")]
    announcements.load_announcements(
        warehouse,
        made.dividend_pages(spark, "announcements", made.announcements_html(*keys)),
    )
    quarantined_df = announcements.quarantine_announcements(warehouse).read()
    assert collect_tuples(quarantined_df, "stock_code", "reason") == [
        (None, "no_stock_code"),
        ("b", "bad_date"),
    ]


def test_history_pages_are_exported_exactly_once_after_interruption(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    listing_pages = made.directory_pages(
        spark, "listing", made.listing("0050　甲", "0050　乙")
    )
    unlisted_page = {"stock_code": "9999", "body": made.history("9")}
    pages = made.dividend_pages(
        spark,
        "history",
        made.history("1,0", None),
        made.history("2"),
        unlisted_page,
        "<p>busy",
    )
    history.export_history(warehouse, pages.where("page_id = 1"), listing_pages)
    history.load_exports(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvFolder, "export", raise_interrupted)
        history.export_history(warehouse, pages, listing_pages)
    for _ in range(2):
        for df in (
            history.export_history(warehouse, pages, listing_pages).read(),
            history.load_exports(warehouse).read(),
        ):
            assert collect_tuples(df, "stock_code", "rights_dividend_value") == [
                ("0050", "1,0"),
                ("0050", "2"),
            ]
    assert get_logged_errors(warehouse) == [(1, "skipped_rows"), (4, "no_table")]


def company_register_json(*companies):
    return json.dumps(
        [{"公司代號": code, "產業別": industry} for code, industry in companies]
    ).encode()


def test_company_register_uses_latest_snapshot_that_is_an_array_of_objects(
    spark, warehouse
):
    valid = company_register_json(("0001", "01"), ("1409", "01"), (None, "02"))
    invalid = [
        b"[]",
        valid[:-5],
        valid[1:-1],
        b"[null]",
        b'[{"a": "b"}, 1]',
        valid + b" x",
        b"[{'a': 'b'}]",
        b"\xff",
    ]
    pages = made.directory_pages(
        spark, "companies", company_register_json(("gone", "01")), valid, *invalid
    )
    assert collect_tuples(
        register.load_companies(warehouse, pages).read(), "stock_code"
    ) == [(None,), ("0001",)]
    assert [reason for _, reason in get_logged_errors(warehouse)] == [
        "no_entries",
        *["bad_json"] * 6,
        "undecodable",
    ]


def test_industry_labels_are_decoded_but_not_stripped(spark, warehouse):
    select_html = "<select name=x><option><option>00.no</select><SELECT NAME='industry_code'><option>pick"
    options_html = "<option>01.a&amp;b </option><option>17.finance<optgroup label=more><option>02</optgroup></select>"
    pages = made.directory_pages(
        spark, "industries", (select_html + options_html).encode(), b"<p>busy"
    )
    assert collect_tuples(register.load_industries(warehouse, pages).read()) == [
        ("01", "a&b "),
        ("02", ""),
    ]


def test_listed_shares_keeps_first_name_per_four_digit_code(spark):
    page = made.listing(" 0050　功", "0050　again", "1101 space", "110123　long", "")
    shares = register.listed_shares(
        parse_listings(made.directory_pages(spark, "listing", page))
    )
    assert collect_tuples(shares) == [("main", "0050", "功")]


def test_builds_version_history_for_frequently_changing_company(spark, many_partitions):
    industries = ["01"] * 20 + [None] * 20 + ["01", "02"] * 10 + ["02"]
    pages = made.directory_pages(
        spark,
        "companies",
        *(company_register_json(("a", industry)) for industry in industries),
    )
    starts = [1, 21, *range(41, 61)]
    expected = [
        (
            version_no,
            industries[start - 1],
            at(start),
            at((end or 62) - 1),
            end and at(end),
        )
        for version_no, (start, end) in enumerate(
            zip(starts, [*starts[1:], None], strict=True), 1
        )
    ]
    versions = company_versions(parse_company_snapshots(pages))
    assert (
        collect_tuples(
            versions, "version_no", "industry", "valid_from", "last_seen", "valid_to"
        )
        == expected
    )


def test_documents_with_arbitrary_keys_round_trip_through_landing_directory(
    spark, tmp_path
):
    pages = made.directory_pages(
        spark,
        "listing",
        {"body": "功\r\n".encode("big5"), "market": "上市 a/b%20+.."},
        {"body": b"\xa5", "market": ""},
        {"body": b"\xff", "charset": "utf-8", "market": "_hidden"},
        {"body": b"text", "charset": "latin-1.gz", "page_id": -4},
        b"",
        None,
    )
    landing_dir = str(tmp_path / "landing area")
    land_documents(pages, landing_dir)
    landed_df = read_documents(spark, landing_dir)
    assert collect_tuples(landed_df) == collect_tuples(pages.where("length(body) > 0"))
    assert collect_tuples(decode_documents(landed_df), "content", "fault") == [
        *[(None, "undecodable")] * 3,
        ("功\r\n", None),
    ]
