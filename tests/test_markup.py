"""Tests for parsing landed documents. The malformed pages and invalid bytes are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests import documents as made
from tests.support import at, collect_tuples
from yieldmill import schemas
from yieldmill.companies.history import store_securities
from yieldmill.files import Folder
from yieldmill.functions import markup
from yieldmill.periods import Period
from yieldmill.sinks.task_files import to_arrow_location
from yieldmill.sources.directory import parse_listings
from yieldmill.sources.dividends import parse_history_crawls
from yieldmill.sources.statements import BALANCE_SPEC, parse_and_validate_tables
from yieldmill.statements import stacked

MALFORMED_TABLES = {
    "<TABLE border=1><TR><TH>a<BR>b</TH><TD class='x'> <b>1</b>&nbsp;</TD></TR></TABLE>": [
        ["ab", "1"]
    ],
    "<table><thead><tr><th>a<th>b<tbody><tr><td>1<td><tr><td>3</table>": [
        ["a", "b"],
        ["1", None],
        ["3"],
    ],
    '<table><tr><td title="a>b <td></table>">1 < 2</td>stray</tr></table>': [["1 < 2"]],
    "<!-- <table><tr><td>0 --><script>'<table>'</script><table><tr><td>1<!-- <td>2 --></table>": [
        ["1"]
    ],
    "<table><tr><td>a<table><tr><td>b</td></tr></table>c</td><td>d</td></tr></table>": [
        ["abc", "d"]
    ],
    "<tablet><table></table>": [],
    "<p title='<table>'>no table<!-- <table>": None,
}


def grid(page, index=0):
    rows = markup.table_rows(page, index)
    return rows and [[cell.cell() for cell in row] for row in rows]


def test_parses_tables_from_malformed_html():
    assert {page: grid(page) for page in MALFORMED_TABLES} == MALFORMED_TABLES


@pytest.mark.parametrize("index", [0, 1])
def test_has_table_matches_full_parser(spark, index):
    pages = spark.createDataFrame([[page] for page in MALFORMED_TABLES], "page string")
    actual = dict(pages.select("page", markup.has_table(col("page"), index)).collect())
    assert actual == {page: grid(page, index) is not None for page in MALFORMED_TABLES}


@pytest.mark.parametrize(
    ("written", "read"),
    {
        "A&amp;Q &amp;lt; &#x4e00;&#65; &apos; R&D": "A&Q &lt; 一A ' R&D",
        "1&comma;234": "1,234",
        "1,234&nbsp": "1,234",
        "&lpar;&AMP;&#20844&#21496": "(&公司",
        "&#150;": "–",
        "&#99999999;&amp;": "\ufffd&",
        f"&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
        "&am<b>p;": "&amp;",
    }.items(),
    ids=range(8),
)
def test_entity_decoding_follows_html5(written, read):
    assert grid(f"<table><tr><td>{written}") == [[read]]


def test_nested_tables_are_indexed_in_document_order():
    page = (
        "<table><tr><td>" * 200
        + "inner"
        + "</table>" * 200
        + "<table><tr><td>next</table>"
    )
    assert [grid(page, index) for index in (0, 199, 200, 201)] == [
        [["inner"]],
        [["inner"]],
        [["next"]],
        None,
    ]


def test_large_page_is_parsed_without_truncation():
    page = (
        "<p>x</p>" * 50_000
        + "<table>"
        + "<tr><td>1</td><td>2</td></tr>" * 50_000
        + "<tr><td>"
        + "y" * 10**6
    )
    assert len(grid(page)) == 50_001


def test_class_filter_matches_whole_tokens_with_any_quote_style():
    matching = [
        'class="h4"',
        "CLASS='x h4 y'",
        "id=a class=h4",
        'title="class=no" class = "h4"',
    ]
    non_matching = [
        'class="h44"',
        'class="H4"',
        'data-class="h4"',
        'title=" class=h4 "',
        'class="x" id="h4"',
    ]
    actual = [
        attrs
        for attrs in matching + non_matching
        if markup.table_rows(f"<table {attrs}><tr>", having=("class", "h4"))
    ]
    assert actual == matching


def test_find_returns_both_wrapper_and_nested_elements():
    page = markup.parse("<div>a<div>b</div><div><div>c</div></div></div><div>d", "div")
    assert [div.cell() for div in page.find("div")] == ["abc", "b", "c", "c", "d"]


def test_history_parser_keeps_all_entries_with_deeply_nested_or_unclosed_tags(spark):
    nested = made.history("1", "2", "3").replace(
        "<ul>", "<div>" * 5000 + "</div>" * 5000 + "<ul>"
    )
    unclosed = made.history(*map(str, range(1, 101))).replace("</div></li>", "</li>")
    crawls = collect_tuples(
        parse_history_crawls(made.dividend_pages(spark, "history", nested, unclosed)),
        "page_id",
        "rows",
    )
    assert [[int(row[2]) for row in rows] for _, rows in crawls] == [
        [1, 2, 3],
        list(range(1, 101)),
    ]


def test_snapshot_supports_5000_headers_and_skips_parsing_superseded_pages(
    spark, warehouse, monkeypatch
):
    def spy_statement_tables(pages):
        parsed_ids.extend(collect_tuples(pages, "page_id"))
        return statement_tables(pages)

    parsed_ids = []
    statement_tables = stacked.statement_tables
    period = Period.last_finished(date(2024, 11, 1))
    monkeypatch.setattr(stacked, "statement_tables", spy_statement_tables)
    wide_page = made.statement_html([f"h{n}" for n in range(5000)], range(5000))
    pages = made.statement_pages(
        spark, made.statement_html(["old"], [1]), wide_page, "<p>error"
    )
    snapshot = stacked.load_snapshot(
        warehouse, pages, "balance", schemas.BALANCE_SHEET_RAW, period, period
    )
    cells = collect_tuples(
        stacked.unpivot_snapshot(snapshot.read()), "column_no", "header", "cell"
    )
    assert cells == [(n + 1, f"h{n}", str(n)) for n in range(5000)]
    assert parsed_ids == [(2,)]
    assert collect_tuples(
        warehouse[schemas.status_table(snapshot.spec)].read(), "n_pages", "n_rows"
    ) == [(3, 1)]


def test_typed_load_prunes_unmapped_columns_and_keeps_all_rows(spark):
    page = made.statement_html(
        ["other", made.CODE, "more", "負債總額"],
        ["x", "1101", "y", "5", "z"],
        ["x", "1102"],
        ["x"],
    )
    tables = parse_and_validate_tables(made.statement_pages(spark, page), BALANCE_SPEC)
    assert collect_tuples(tables, "headers", "rows", "n_rows") == [
        (["公司代號", "負債總額"], [["1101", "5"], ["1102"], []], 3)
    ]


def test_extension_characters_and_invalid_bytes_require_tolerant_decoding(spark):
    pages = made.directory_pages(
        spark, "listing", made.listing("2353　宏X").replace(b"X", b"\xf9\xd6\xff")
    )
    assert collect_tuples(parse_listings(pages), "securities", "fault") == [
        (None, "undecodable")
    ]
    assert collect_tuples(
        parse_listings(pages, tolerant=True), "securities", "fault"
    ) == [(["2353　宏碁\ufffd"], None)]


def test_store_securities_tracks_new_listings_renames_and_delistings(spark, warehouse):
    old_page = made.listing("1101　old", "00631L　fund")
    new_page = made.listing("1101　new　name", "1101　again", "2330　came", "9 x")
    securities_table = store_securities(
        warehouse,
        made.directory_pages(spark, "listing", old_page, new_page, b"<p>error"),
    )
    assert [row[1:] for row in collect_tuples(securities_table.read())] == [
        ("00631L", "fund", at(1), at(1), False),
        ("1101", "new　name", at(1), at(2), True),
        ("2330", "came", at(2), at(2), True),
    ]
    assert collect_tuples(
        warehouse[schemas.ERROR_LOG].read(), "document_id", "reason"
    ) == [(3, "no_table")]


@pytest.mark.parametrize(
    ("uri", "expected"),
    {
        "file:/data/a%20b": ("LocalFileSystem", {}, "/data/a b"),
        "s3a://lake/in": (
            "S3FileSystem",
            {"access_key": "own", "endpoint_override": "s3.example"},
            "lake/in",
        ),
        "gs://lake/in": ("GcsFileSystem", {}, "lake/in"),
        "abfss://box@acct.dfs.example/in": (
            "AzureFileSystem",
            {"account_name": "acct", "account_key": "k"},
            "box/in",
        ),
    }.items(),
)
def test_converts_hadoop_uri_and_config_to_arrow_location(uri, expected):
    # These are dummy credentials.
    hadoop_conf = {
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.endpoint": "s3.example",
    }
    hadoop_conf["fs.azure.account.key.acct.dfs.example"] = "k"

    def get_settings(prefix):
        return {
            name.removeprefix(prefix): value
            for name, value in hadoop_conf.items()
            if name.startswith(prefix)
        }

    assert to_arrow_location(uri, get_settings) == expected


def test_other_schemes_fall_back_to_hadoop_filesystem_with_session_config(
    spark, tmp_path
):
    fs_type, options, path = to_arrow_location(
        "viewfs://cluster/in", Folder(spark, str(tmp_path)).settings
    )
    assert (fs_type, options["host"], path) == (
        "HadoopFileSystem",
        "viewfs://cluster",
        "/in",
    )
    assert "fs.defaultFS" in options["extra_conf"]
