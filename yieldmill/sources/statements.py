"""Parse statement pages, each holding one market's balance sheets, cash flows or income statements for one period."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldmill.operators.filters import filter_periods
from yieldmill.operators.headers import require_headers
from yieldmill.periods import Period
from yieldmill.schemas import BALANCE_SHEET, CASHFLOW_STATEMENT, TableSpec
from yieldmill.sources.html_tables import parse_tables

KINDS = ("balance", "cashflow", "income")

# The title, the unit and the financial institutions come first; ordinary companies are in the fourth table.
DATA_TABLE_INDEX = 3

# Source header aliases for each target column, in order of preference.
COMPANY_HEADERS = {"stock_code": ("公司代號",), "company_name": ("公司名稱",)}
BALANCE_HEADERS = {
    **COMPANY_HEADERS,
    "current_assets": ("流動資產",),
    "non_current_assets": ("非流動資產",),
    "total_assets": ("資產總計",),
    "current_liabilities": ("流動負債",),
    "non_current_liabilities": ("非流動負債",),
    "total_liabilities": ("負債總計", "負債總額"),
    "treasury_stock": ("庫藏股票",),
    "parent_equity": ("歸屬於母公司業主之權益合計",),
    "joint_control_equity": ("共同控制下前手權益",),
    "non_control_equity": ("非控制權益",),
    "total_equity": ("權益總計", "權益總額"),
    "reference_net_value": ("每股參考淨值",),
}
CASHFLOW_HEADERS = {
    **COMPANY_HEADERS,
    "operating_cashflow": ("營業活動之淨現金流入（流出）",),
    "investing_cashflow": ("投資活動之淨現金流入（流出）",),
    "financing_cashflow": ("籌資活動之淨現金流入（流出）",),
    "exchange_rate_effect": ("匯率變動對現金及約當現金之影響",),
    "net_cash_increase": ("本期現金及約當現金增加（減少）數",),
    "cash_end_of_period": ("期末現金及約當現金餘額",),
    "cash_beginning_of_period": ("期初現金及約當現金餘額",),
}


@dataclass(frozen=True)
class StatementSpec:
    """Mapping from pages of one `kind` to a typed table. A `strict` spec rejects pages with any header missing."""

    kind: str
    table: TableSpec
    headers: Mapping[str, tuple[str, ...]]
    strict: bool

    @property
    def required_headers(self) -> list[str]:
        return [aliases[0] for aliases in self.headers.values()] if self.strict else []


BALANCE_SPEC = StatementSpec("balance", BALANCE_SHEET, BALANCE_HEADERS, strict=False)
CASHFLOW_SPEC = StatementSpec(
    "cashflow", CASHFLOW_STATEMENT, CASHFLOW_HEADERS, strict=True
)


def statement_tables(
    pages: DataFrame,
    kind: str | None = None,
    first: Period | None = None,
    last: Period | None = None,
) -> DataFrame:
    """Filter pages by kind and period range, then parse their data tables. Other pages are never parsed."""
    filtered_pages = filter_periods(pages, first, last)
    return parse_tables(
        filtered_pages.where(col("kind") == kind) if kind else filtered_pages,
        DATA_TABLE_INDEX,
    )


def parse_and_validate_tables(
    pages: DataFrame,
    form: StatementSpec,
    first: Period | None = None,
    last: Period | None = None,
) -> DataFrame:
    """Parse like `statement_tables`, but keep only the spec's columns and reject pages missing a required header."""
    filtered_pages = filter_periods(pages, first, last).where(col("kind") == form.kind)
    selected_headers = {
        header for aliases in form.headers.values() for header in aliases
    }
    return require_headers(
        parse_tables(filtered_pages, DATA_TABLE_INDEX, selected_headers),
        form.required_headers,
    )
