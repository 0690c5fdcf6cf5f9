"""Test data builders for landing documents. All companies and figures are synthetic."""

from tests.support import at, table
from yieldmill.schemas import (
    DIRECTORY_PAGES,
    DIVIDEND_PAGES,
    QUOTE_FILES,
    STATEMENT_PAGES,
)

CODE, NAME = "公司 代號", "公司名稱"


def html_table(headers, *rows):
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table><tr>{head}</tr>{body}</table>"


def statement_html(headers, *rows):
    return "<table><tr><td>title</td></tr></table>" * 3 + html_table(headers, *rows)


def announcements_html(*keys, width=15):
    return html_table(
        range(width),
        *([day, code, "name", "1,000.50", *["--"] * (width - 4)] for day, code in keys),
    )


def quote_line(code, close="10.00", sign="+", suffix=""):
    fields = [
        code,
        "a name ",
        "1,000",
        "2",
        "10,000",
        "9.50",
        close,
        "9.00",
        close,
        sign,
        *["--"] * 5,
        "1,2.5",
    ]
    return "".join(f'"{field}",' for field in fields) + suffix


def quotes(*lines):
    return "\r\n".join(['"index","close",', '"heading",' * 16, *lines, '"notes"'])


def history(*dividends):
    def render_entry(amount):
        cells = [amount, "-", "1%", "100", "2024/07/01", "-", "2024/08/01", "-", "31"]
        cells_html = "<div>2024</div><div><div>2023</div></div>" + "".join(
            f"<div>{cell}</div>" for cell in cells
        )
        return (
            f'<li class="List(n)"><div>{cells_html}</div></li>'
            if amount
            else '<li class="List(n)"><div>x</div></li>'
        )

    return f'<div class="table-body"><ul>{"".join(map(render_entry, dividends))}</ul></div>'


def listing(*cells):
    rows = "".join(f"<tr><td>{cell}</td><td>2020/01/01</td></tr>" for cell in cells)
    return (
        f"<table class=h4><tr><td>0000　title</td><td></td></tr>{rows}</table>".encode(
            "big5"
        )
    )


def _create_documents_df(spark, spec, documents, **defaults):
    """Create a documents DataFrame with sequential IDs from 1. Fetch times follow the same order unless overridden."""
    rows = [
        document if isinstance(document, dict) else {"body": document}
        for document in documents
    ]
    rows_with_ids = [
        {"page_id": n, "file_id": n, "fetched_at": at(n), **row}
        for n, row in enumerate(rows, 1)
    ]
    return table(spark, spec, rows_with_ids, market="main", **defaults)


def statement_pages(spark, *documents, kind="balance"):
    return _create_documents_df(
        spark, STATEMENT_PAGES, documents, kind=kind, year=113, quarter=3
    )


def quote_files(spark, *documents):
    return _create_documents_df(spark, QUOTE_FILES, documents, record_date=at(0).date())


def dividend_pages(spark, kind, *documents):
    return _create_documents_df(
        spark, DIVIDEND_PAGES, documents, kind=kind, stock_code="0050"
    )


def directory_pages(spark, kind, *documents):
    return _create_documents_df(
        spark,
        DIRECTORY_PAGES,
        documents,
        kind=kind,
        charset="big5" if kind == "listing" else "utf-8",
    )
