"""Row-by-row reference implementations of the document loads, using Python's built-in HTML and JSON parsers.

Each public function takes a data directory and returns the expected rows for the query of the same name.
"""

import json
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

from tests.html_tree import parse_html
from tests.support import read_parquet_rows
from yieldmill import schemas
from yieldmill.sources.directory import COMPANY_KEYS
from yieldmill.sources.statements import BALANCE_HEADERS, CASHFLOW_HEADERS, KINDS

CANONICAL_CASHFLOW_HEADERS = {aliases[0] for aliases in CASHFLOW_HEADERS.values()}


def _is_number(text):
    return bool(
        text and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip().replace(",", ""))
    )


def _strip_thousands_separators(cell):
    return cell.replace(",", "") if _is_number(cell) else cell


def _parse_amount(cell, digits=18):
    if not _is_number(cell):
        return None
    value = Decimal(_strip_thousands_separators(cell)).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=999)
    )
    return value if abs(value) < 10**digits else None


def _period(row):
    return row["year"], row["quarter"]


def _read_documents(data_dir, name, kind=None):
    """Read documents in fetch order, adding the decoded body as `text`."""
    documents = [
        row
        for row in read_parquet_rows(data_dir, name)
        if kind in (None, row.get("kind"))
    ]
    for row in documents:
        body = row["body"] or ""
        row["id"] = row.get("page_id", row.get("file_id"))
        row["text"] = body.decode(row["charset"]) if isinstance(body, bytes) else body
    return sorted(documents, key=lambda row: (row["fetched_at"], row["id"]))


def _with_parsed_table(page, table_index):
    tables = parse_html(page["text"]).find("table")
    if len(tables) <= table_index:
        return {**page, "headers": None, "rows": []}
    header_row, *body_rows = tables[table_index].find("tr")
    headers = ["".join(cell.text.split()) for cell in header_row.find("td", "th")]
    rows = [
        [cell.cell for cell in row.find("td", "th")]
        for row in body_rows
        if row.find("td")
    ]
    return {
        **page,
        "headers": headers,
        "rows": [(row + [None] * len(headers))[: len(headers)] for row in rows],
    }


@cache
def _statement_pages(data_dir):
    return [
        _with_parsed_table(page, 3)
        for page in _read_documents(data_dir, "statement_pages")
    ]


def _get_valid_pages(data_dir, kind, first=(0, 0), last=(999, 4), required=frozenset()):
    return [
        page
        for page in _statement_pages(data_dir)
        if page["kind"] == kind and first <= _period(page) <= last
        if page["headers"] is not None and required <= set(page["headers"])
    ]


def _get_cell_by_header(page, row, aliases, absent=None):
    return next(
        (
            row[page["headers"].index(header)]
            for header in aliases
            if header in page["headers"]
        ),
        absent,
    )


def _upsert_statements(data_dir, name, headers, pages):
    result = {
        (row["stock_code"], *_period(row)): row
        for row in read_parquet_rows(data_dir, name)
    }
    for page in pages:
        for row in page["rows"]:
            cells = {
                column: _get_cell_by_header(page, row, aliases, "N/A")
                for column, aliases in headers.items()
            }
            code = cells.pop("stock_code")
            company = cells.pop("company_name")
            if code is not None:
                key = (code, *_period(page))
                result[key] = {
                    **dict(zip(schemas.COMPANY_PERIOD, key, strict=True)),
                    "company_name": company,
                    **{
                        c: _parse_amount(cell, 8 if c == "reference_net_value" else 18)
                        or 0
                        for c, cell in cells.items()
                    },
                    "created_at": (
                        result[key]["created_at"]
                        if key in result
                        else page["fetched_at"]
                    ),
                }
    return list(result.values())


def balance_sheets(data_dir, *periods):
    return _upsert_statements(
        data_dir,
        "balance_sheet",
        BALANCE_HEADERS,
        _get_valid_pages(data_dir, "balance", *periods),
    )


def balance_sheet_latest_load(data_dir):
    return balance_sheets(data_dir, (113, 3), (113, 3))


def balance_sheet_backfill(data_dir):
    return balance_sheets(data_dir, (103, 1), (113, 2))


def stream_balance_sheet(data_dir):
    return balance_sheets(data_dir)


def stream_cashflow_statement(data_dir, *periods):
    pages = _get_valid_pages(
        data_dir, "cashflow", *periods, required=CANONICAL_CASHFLOW_HEADERS
    )
    return _upsert_statements(data_dir, "cashflow_statement", CASHFLOW_HEADERS, pages)


def cashflow_statement_load(data_dir):
    return stream_cashflow_statement(data_dir, (103, 1), (113, 3))


def _iter_statement_rows(data_dir, kind):
    latest_pages = {
        (*_period(page), page["market"]): page
        for page in _get_valid_pages(data_dir, kind, (103, 1), (113, 4))
    }
    pages = [latest_pages[key] for key in sorted(latest_pages)]
    headers = list(
        dict.fromkeys(header for page in pages for header in page["headers"])
    )
    for page in pages:
        for row_no, row in enumerate(page["rows"], 1):
            yield page, row_no, {
                header: _strip_thousands_separators(
                    _get_cell_by_header(page, row, [header])
                )
                for header in headers
            }


def income_statement_load(data_dir):
    rows = []
    for page, _, cells in _iter_statement_rows(data_dir, "income"):
        code, *rest = cells.values()
        if len(cells) == 30:
            rows.append(
                dict(
                    zip(
                        schemas.INCOME_STATEMENT.columns,
                        [code, *_period(page), *rest],
                        strict=True,
                    )
                )
            )
    return rows


def _build_snapshot(data_dir, kind):
    return [
        {name: page[name] for name in ("market", "year", "quarter")}
        | {
            "row_no": row_no,
            "column_no": column_no,
            "header": header,
            "cell": cells[header],
        }
        for page, row_no, cells in _iter_statement_rows(data_dir, kind)
        for column_no, header in enumerate(cells, 1)
    ]


def balance_sheet_raw_snapshot(data_dir):
    return _build_snapshot(data_dir, "balance")


def cashflow_raw_snapshot(data_dir):
    return _build_snapshot(data_dir, "cashflow")


def statement_period_status(data_dir):
    key_columns = "market", "kind", "year", "quarter"
    periods = [(year, quarter) for year in range(103, 114) for quarter in range(1, 5)][
        :-1
    ]
    markets = {page["market"] for page in _statement_pages(data_dir)}
    keys = [
        (market, kind, *period)
        for market in markets
        for kind in KINDS
        for period in periods
    ]
    result = {
        key: dict(
            zip(key_columns, key, strict=True), n_pages=0, status="failed", n_rows=0
        )
        for key in keys
    }
    for page in _statement_pages(data_dir):
        if row := result.get(tuple(page[name] for name in key_columns)):
            row["n_pages"] += 1
            if page["headers"] is not None and (
                page["kind"] != "cashflow"
                or CANONICAL_CASHFLOW_HEADERS <= set(page["headers"])
            ):
                row.update(status="success", n_rows=len(page["rows"]))
    return list(result.values())


def statement_header_drift(data_dir):
    header_stats = defaultdict(list)
    for page in _statement_pages(data_dir):
        for header in set(page["headers"] or ()) - {""}:
            index = page["headers"].index(header)
            n_numeric = sum(_is_number(row[index]) for row in page["rows"])
            period = page["year"] * 10 + page["quarter"]
            header_stats[page["kind"], header].append(
                (period, index + 1, n_numeric, len(page["rows"]) - n_numeric)
            )
    rows = []
    for (kind, header), page_stats in header_stats.items():
        periods, positions, numeric_counts, other_counts = zip(*page_stats, strict=True)
        rows.append(
            {"kind": kind, "header": header, "n_pages": len(page_stats)}
            | {"first_period": min(periods), "last_period": max(periods)}
            | {"min_position": min(positions), "max_position": max(positions)}
            | {"n_numeric": sum(numeric_counts), "n_other": sum(other_counts)}
        )
    return rows


def restatement_history(data_dir):
    changes = []
    for item in ("total_assets", "total_liabilities", "total_equity"):
        latest_values = {
            (row["stock_code"], *_period(row)): row[item]
            for row in read_parquet_rows(data_dir, "balance_sheet")
        }
        for page in _get_valid_pages(data_dir, "balance"):
            for row_no, row in enumerate(page["rows"], 1):
                key = (
                    _get_cell_by_header(page, row, BALANCE_HEADERS["stock_code"]),
                    *_period(page),
                )
                value = _parse_amount(
                    _get_cell_by_header(page, row, BALANCE_HEADERS[item])
                )
                if key[0] is None or value is None:
                    continue
                if latest_values.get(key) not in (None, value):
                    changes.append(
                        dict(zip(schemas.COMPANY_PERIOD, key, strict=True), item=item)
                        | {
                            "page_id": page["id"],
                            "row_no": row_no,
                            "fetched_at": page["fetched_at"],
                        }
                        | {"old_value": latest_values[key], "new_value": value}
                    )
                latest_values[key] = value
    return changes


def _iter_company_snapshots(data_dir):
    for page in _read_documents(data_dir, "directory_pages", "companies"):
        try:
            records = json.loads(page["text"])
        except ValueError:
            continue
        if (
            records
            and isinstance(records, list)
            and all(isinstance(item, dict) for item in records)
        ):
            yield page, [
                {name: item.get(key) for name, key in COMPANY_KEYS.items()}
                for item in records
            ]


def _parse_report_date(text):
    try:
        year, month, day = map(
            int, re.fullmatch("([0-9]{3})([0-9]{2})([0-9]{2})", text).groups()
        )
        return date(year + 1911, month, day)
    except (AttributeError, TypeError, ValueError):
        return None


def company_info_load(data_dir):
    latest_by_market = {
        page["market"]: companies
        for page, companies in _iter_company_snapshots(data_dir)
    }
    rows = [row for companies in latest_by_market.values() for row in companies]
    for row in rows:
        row["report_date"] = _parse_report_date(row["report_date"])
        if (row["foreign_country"] or "").strip() == "－":
            row["foreign_country"] = None
    return [
        row for row in rows if row["stock_code"] not in ("1409", "1718", "2207", "2905")
    ]


def industry_load(data_dir):
    labels = []
    for page in _read_documents(data_dir, "directory_pages", "industries"):
        menus = [
            menu
            for menu in parse_html(page["text"]).find("select")
            if menu.has("name", "industry_code")
        ]
        if menus:
            labels = [option.text for option in menus[0].find("option")[1:]]
    return [
        {"industry_code": label[:2], "industry_name": label[3:]}
        for label in labels
        if label[:2] != "17"
    ]


def dimension_refresh(data_dir):
    industries = industry_load(data_dir)
    return [
        {name: (company | industry)[name] for name in schemas.COMPANY_INDUSTRY.columns}
        for company in company_info_load(data_dir)
        for industry in industries
        if company["industry"] == industry["industry_code"]
    ]


def company_change_history(data_dir):
    histories = defaultdict(list)
    for page, companies in _iter_company_snapshots(data_dir):
        for company in companies:
            versions, fetched_at = histories[company["stock_code"]], page["fetched_at"]
            attributes = {
                name: company[name]
                for name in ("company_name", "company_abbreviation", "industry")
            }
            if versions and attributes.items() <= versions[-1].items():
                versions[-1]["last_seen"] = fetched_at
                continue
            if versions:
                versions[-1]["valid_to"] = fetched_at
            key = {"stock_code": company["stock_code"], "version_no": len(versions) + 1}
            versions.append(
                key
                | attributes
                | {"valid_from": fetched_at, "last_seen": fetched_at, "valid_to": None}
            )
    return [
        version
        for code, versions in histories.items()
        if code is not None
        for version in versions
    ]


def ticker_universe(data_dir):
    latest_by_market, tickers = {}, {}
    for page in _read_documents(data_dir, "directory_pages", "listing"):
        if tables := [
            table
            for table in parse_html(page["text"]).find("table")
            if table.has("class", "h4")
        ]:
            latest_by_market[page["market"]] = tables[0]
    for market, table in latest_by_market.items():
        for cells in (row.find("td") for row in table.find("tr")[1:]):
            if len(cells) > 1 and re.match("[0-9]{4}　", cells[0].cell or ""):
                tickers.setdefault((market, cells[0].cell[:4]), cells[0].cell[5:])
    return [
        {"market": market, "stock_code": code, "stock_name": name}
        for (market, code), name in tickers.items()
    ]


def landed_documents_read(data_dir):
    return [
        {name: page[name] for name in ("page_id", "kind", "market")}
        | {
            "n_bytes": len(page["body"]),
            "content": page["text"],
            "is_blank": not page["text"].strip(),
        }
        for page in _read_documents(data_dir, "directory_pages")
        if page["body"]
    ]


def _announcement_pages(data_dir):
    return [
        _with_parsed_table(page, 0)
        for page in _read_documents(data_dir, "dividend_pages", "announcements")
    ]


def _parse_announcements(data_dir):
    rows = [
        row
        for page in _announcement_pages(data_dir)
        for row in page["rows"]
        if len(row) == 15
    ]
    return [
        dict(
            zip(
                schemas.DIVIDEND_ANNOUNCEMENTS.columns,
                map(_strip_thousands_separators, row),
                strict=True,
            )
        )
        for row in rows
    ]


def announcements_load(data_dir):
    return read_parquet_rows(data_dir, "dividend_announcements") + _parse_announcements(
        data_dir
    )


def stream_announcements(data_dir):
    rows = read_parquet_rows(data_dir, "dividend_announcements")
    seen_keys = {(row["ex_dividend_date"], row["stock_code"]) for row in rows}
    for row in _parse_announcements(data_dir):
        key = row["ex_dividend_date"], row["stock_code"]
        if None not in key and key not in seen_keys:
            seen_keys.add(key)
            rows.append(row)
    return rows


def _iter_history_pages(data_dir):
    for page in _read_documents(data_dir, "dividend_pages", "history"):
        containers = [
            div
            for div in parse_html(page["text"]).find("div")
            if div.has("class", "table-body")
        ]
        items = [
            item
            for div in containers[:1]
            for item in div.find("li")
            if item.has("class", "List(n)")
        ]
        entries = [[div.cell for div in item.find("div")] for item in items]
        rows = [
            [page["stock_code"], *cells[1:3], *cells[4:13]]
            for cells in entries
            if len(cells) >= 13
        ]
        yield page["stock_code"], [
            dict(zip(schemas.DIVIDEND_HISTORY.columns, row, strict=True))
            for row in rows
        ]


def dividend_history_export(data_dir):
    listed_codes = {row["stock_code"] for row in ticker_universe(data_dir)}
    return [
        row
        for code, rows in _iter_history_pages(data_dir)
        if code in listed_codes
        for row in rows
    ]


def stream_dividend_history(data_dir):
    latest_by_code = {
        code: rows
        for code, rows in _iter_history_pages(data_dir)
        if code is not None and rows
    }
    unchanged_rows = [
        row
        for row in read_parquet_rows(data_dir, "dividend_history")
        if row["stock_code"] not in latest_by_code
    ]
    return unchanged_rows + [row for rows in latest_by_code.values() for row in rows]


def _get_taipei_fetch_time(document):
    return document["fetched_at"].replace(tzinfo=None) + timedelta(hours=8)


def _quote_files(data_dir):
    """Yield each quote file with its record date, validation error (or None) and stock codes."""
    for file in _read_documents(data_dir, "quote_files"):
        lines = [
            line.split('",')
            for line in re.split("\r?\n", file["text"])
            if not line.startswith("=")
        ]
        section = [
            [re.sub('[" ]', "", field) for field in line]
            for line in lines
            if len(line) == 17
        ]
        numeric_fields = [
            field
            for line in section[1:]
            for field in line[2:9] + line[10:15]
            if field not in ("", "--")
        ]
        codes = {line[0] for line in section[1:]}
        error = None
        if not section:
            error = "no_table" if file["text"].strip() else "empty"
        elif not all(map(_is_number, numeric_fields)) or "" in codes:
            error = "bad_value"
        yield file, file["record_date"] or _get_taipei_fetch_time(
            file
        ).date(), error, codes


def _iter_quote_errors(data_dir):
    seen_keys = {
        (row["record_date"], row["stock_code"])
        for row in read_parquet_rows(data_dir, "stock_prices")
    }
    for file, day, error, codes in _quote_files(data_dir):
        keys = {(day, code) for code in codes}
        if error or keys <= seen_keys:
            yield file, error or "no_new_data"
        else:
            seen_keys |= keys


def quote_refetch_list(data_dir):
    attempts_by_key = defaultdict(list)
    for file, day, error, codes in _quote_files(data_dir):
        attempts_by_key[file["market"], day].append(
            (file["fetched_at"], error or (None if codes else "no_entries"))
        )
    failed = {
        key: attempts
        for key, attempts in attempts_by_key.items()
        if all(error for _, error in attempts)
    }
    trading_days = {
        row["record_date"] for row in read_parquet_rows(data_dir, "stock_prices")
    }
    trading_days |= {day for _, day in attempts_by_key.keys() - failed.keys()}
    columns = "market", "record_date", "n_attempts", "last_attempt", "reason"
    rows = [
        (*key, len(attempts), *attempts[-1])
        for key, attempts in failed.items()
        if key[1] in trading_days
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def load_error_log(data_dir):
    errors = [
        ("stock_prices", file, reason, None)
        for file, reason in _iter_quote_errors(data_dir)
    ]
    for page in _announcement_pages(data_dir):
        if page["headers"] is None or page["rows"] and len(page["headers"]) != 15:
            errors.append(
                (
                    "dividend_announcements",
                    page,
                    "bad_width" if page["rows"] else "no_table",
                    None,
                )
            )
    for page in _statement_pages(data_dir):
        if page["kind"] == "cashflow" and page["headers"] is None:
            errors.append(("cashflow_statement", page, "no_table", None))
        elif page["kind"] == "cashflow" and (
            missing := CANONICAL_CASHFLOW_HEADERS - set(page["headers"])
        ):
            errors.append(
                (
                    "cashflow_statement",
                    page,
                    "missing_headers",
                    ",".join(sorted(missing)),
                )
            )
    return [
        {
            "table_name": name,
            "document_id": document["id"],
            "reason": reason if document["text"].strip() else "empty",
        }
        | {"missing_headers": missing, "logged_at": _get_taipei_fetch_time(document)}
        for name, document, reason, missing in errors
    ]
