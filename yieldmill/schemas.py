"""Table catalog: schemas, keys and storage layout of all landing and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple


class Partitioning(NamedTuple):
    """A partition column name and the SQL expression for its value, which must be a non-null integer."""

    name: str
    expression: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `columns` maps names to SQL types. `lineage` columns are stored alongside them but hidden from readers; they
    identify each row's source document, which makes loads idempotent. `order` is the sort order of the data
    files, which lets readers skip most of them using Parquet statistics.

    If every page is a full snapshot of one stock or market, `snapshot_of` names that key. The table is then
    append-only, and readers see only the rows of the latest page for each key value.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    order: tuple[str, ...] = ()
    snapshot_of: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}

    def only(self, *names: str) -> TableSpec:
        """Return a copy of this spec projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


AMOUNT = "decimal(20,2)"
REPAIRED_AMOUNT = "decimal(22,2)"
PRICE = "decimal(10,2)"
DIVIDEND = "decimal(10,4)"
DIVIDEND_SUM = "decimal(20,4)"

BY_PERIOD = Partitioning("period", "year * 10 + quarter")
BY_MONTH = Partitioning("month", "year(record_date) * 100 + month(record_date)")
BY_EX_YEAR = Partitioning("ex_year", "year(ex_dividend_date)")

PERIOD = ("year", "quarter")
COMPANY_PERIOD = ("stock_code", *PERIOD)
STOCK_DAY = ("stock_code", "record_date")
STOCK_EX_DATE = ("stock_code", "ex_dividend_date")
FETCH_ORDER = ("fetched_at", "page_id")

_COMPANY_PERIOD_COLUMNS = {"stock_code": "string", "year": "int", "quarter": "int"}
_QUARTERLY_LAYOUT = {
    "key": COMPANY_PERIOD,
    "partitioning": BY_PERIOD,
    "order": ("stock_code",),
}
_PAGE_LINEAGE = {"fetched_at": "timestamp", "page_id": "bigint"}
_ROW_LINEAGE = {**_PAGE_LINEAGE, "row_no": "int", "created_by_fetch": "boolean"}

# Landing tables: one row per fetched document.

STATEMENT_PAGES = TableSpec(
    "statement_pages",
    {
        "page_id": "bigint",
        **_columns_of_type("string", "kind market"),
        **_columns_of_type("int", "year quarter"),
        "fetched_at": "timestamp",
        "body": "string",
    },
)
QUOTE_FILES = TableSpec(
    "quote_files",
    {
        "file_id": "bigint",
        "market": "string",
        "record_date": "date",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
DIVIDEND_PAGES = TableSpec(
    "dividend_pages",
    {
        "page_id": "bigint",
        **_columns_of_type("string", "kind market stock_code"),
        "record_date": "date",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
DIRECTORY_PAGES = TableSpec(
    "directory_pages",
    {
        "page_id": "bigint",
        **_columns_of_type("string", "kind market"),
        "fetched_at": "timestamp",
        "charset": "string",
        "body": "binary",
    },
)

# Tables loaded from the raw documents.

INDUSTRY = TableSpec(
    "industry", _columns_of_type("string", "industry_code industry_name")
)
COMPANY_INFO = TableSpec(
    "company_info",
    {
        "report_date": "date",
        **_columns_of_type(
            "string",
            "stock_code company_name company_abbreviation foreign_country industry",
        ),
        **_columns_of_type("string", "tax_id founded_date listed_date"),
    },
)
BALANCE_SHEET = TableSpec(
    "balance_sheet",
    {
        **_COMPANY_PERIOD_COLUMNS,
        "company_name": "string",
        **_columns_of_type(AMOUNT, "current_assets non_current_assets total_assets"),
        **_columns_of_type(
            AMOUNT, "current_liabilities non_current_liabilities total_liabilities"
        ),
        **_columns_of_type(
            AMOUNT,
            "treasury_stock parent_equity joint_control_equity non_control_equity total_equity",
        ),
        "reference_net_value": PRICE,
        "created_at": "timestamp",
    },
    lineage=_ROW_LINEAGE,
    **_QUARTERLY_LAYOUT,
)
CASHFLOW_STATEMENT = TableSpec(
    "cashflow_statement",
    {
        **_COMPANY_PERIOD_COLUMNS,
        "company_name": "string",
        **_columns_of_type(
            AMOUNT,
            "operating_cashflow investing_cashflow financing_cashflow exchange_rate_effect",
        ),
        **_columns_of_type(
            AMOUNT, "net_cash_increase cash_end_of_period cash_beginning_of_period"
        ),
        "created_at": "timestamp",
    },
    lineage=_ROW_LINEAGE,
    **_QUARTERLY_LAYOUT,
)
INCOME_STATEMENT = TableSpec(
    "income_statement",
    {
        **_COMPANY_PERIOD_COLUMNS,
        **_columns_of_type(
            "string",
            """
            company_name operating_revenue operating_cost gross_profit unrealized_sales_profit
            realized_sales_profit net_gross_profit operating_expenses net_other_gains operating_profit
            non_operating_income profit_before_tax income_tax continuing_profit discontinued_profit
            pre_consolidation_nci_profit net_profit other_comprehensive_income
            pre_consolidation_nci_comprehensive total_comprehensive_income net_profit_parent
            net_profit_joint_control net_profit_nci comprehensive_parent comprehensive_joint_control
            comprehensive_nci basic_eps bio_assets_initial_gain bio_assets_fair_value_change
            """,
        ),
    },
)
BALANCE_SHEET_RAW = TableSpec(
    "balance_sheet_raw_snapshot",
    {"market": "string", **_columns_of_type("int", "year quarter row_no")},
)
CASHFLOW_RAW = TableSpec("cashflow_raw_snapshot", BALANCE_SHEET_RAW.columns)
STOCK_PRICES = TableSpec(
    "stock_prices",
    {
        "record_date": "date",
        **_columns_of_type("string", "stock_code stock_name"),
        **_columns_of_type(
            "double", "transaction_volume transaction_count transaction_amount"
        ),
        **_columns_of_type(
            "double", "opening_price highest_price lowest_price closing_price"
        ),
        "price_change_symbol": "string",
        **_columns_of_type(
            "double",
            "price_change last_bid_price last_bid_volume last_ask_price last_ask_volume",
        ),
        **_columns_of_type("string", "pe_ratio additional_info"),
    },
    lineage={"file_id": "bigint"},
    partitioning=BY_MONTH,
    order=("record_date", "stock_code"),
)
DIVIDEND_ANNOUNCEMENTS = TableSpec(
    "dividend_announcements",
    _columns_of_type(
        "string",
        """
        ex_dividend_date stock_code stock_name pre_ex_dividend_close_price ex_dividend_reference_price
        rights_dividend_value rights_or_dividend upper_limit_price lower_limit_price opening_reference_price
        dividend_deduction_reference_price detailed_info latest_report_period latest_report_net_value
        latest_report_earnings
        """,
    ),
    lineage=_PAGE_LINEAGE,
)
DIVIDEND_HISTORY = TableSpec(
    "dividend_history",
    _columns_of_type(
        "string",
        """
        stock_code dropa dropb rights_dividend_value field_5 yield_text pre_ex_dividend_close_price
        ex_dividend_date field_9 end_date field_11 days_text
        """,
    ),
    lineage={**_PAGE_LINEAGE, "export": "string"},
    snapshot_of=("stock_code",),
)

# Parsed contents of each market's latest valid directory pages, so the daily refresh can skip reparsing them.

_MARKET_SNAPSHOT_OPTIONS = {"lineage": _PAGE_LINEAGE, "snapshot_of": ("market",)}
_COMPANIES_TYPE = (
    f"array<struct<{','.join(f'{name}:string' for name in COMPANY_INFO.columns)}>>"
)

MARKET_LISTINGS = TableSpec(
    "market_listings",
    {"market": "string", "stock_codes": "array<string>"},
    **_MARKET_SNAPSHOT_OPTIONS,
)
MARKET_REGISTERS = TableSpec(
    "market_registers",
    {"market": "string", "companies": _COMPANIES_TYPE},
    **_MARKET_SNAPSHOT_OPTIONS,
)
INDUSTRY_MENUS = TableSpec(
    "industry_menus",
    {"market": "string", "labels": "array<string>"},
    **_MARKET_SNAPSHOT_OPTIONS,
)

# Derived tables.

COMPANY_INDUSTRY = TableSpec(
    "company_industry",
    {
        "report_date": "date",
        **_columns_of_type(
            "string", "stock_code company_abbreviation industry_name industry_code"
        ),
    },
)
COMPANY_VERSIONS = TableSpec(
    "company_versions",
    {
        "stock_code": "string",
        "version_no": "int",
        **_columns_of_type("string", "company_name company_abbreviation industry"),
        **_columns_of_type("timestamp", "valid_from last_seen valid_to"),
    },
    key=("stock_code", "version_no"),
)
SECURITIES = TableSpec(
    "securities",
    {
        **_columns_of_type("string", "market stock_code stock_name"),
        **_columns_of_type("timestamp", "first_seen last_seen"),
        "is_listed": "boolean",
    },
    key=("market", "stock_code"),
)
INCOME_RATIOS = TableSpec(
    "income_ratios",
    {
        **_COMPANY_PERIOD_COLUMNS,
        **_columns_of_type(
            "double",
            "gross_profit gross_profit_margin operating_profit_margin net_profit_margin",
        ),
        "earnings_per_share": "double",
    },
)
DEBT_RATIOS = TableSpec(
    "debt_ratios",
    {
        **_COMPANY_PERIOD_COLUMNS,
        **_columns_of_type(AMOUNT, "debt_to_assets_ratio current_ratio"),
    },
    **_QUARTERLY_LAYOUT,
)
REPAIRED_BALANCE_SHEETS = TableSpec(
    "mended_balance_sheets",
    {
        **_COMPANY_PERIOD_COLUMNS,
        **_columns_of_type(
            REPAIRED_AMOUNT, "current_assets non_current_assets total_assets"
        ),
        **_columns_of_type(
            REPAIRED_AMOUNT,
            "current_liabilities non_current_liabilities total_liabilities total_equity",
        ),
        "status": "string",
        "n_changed": "int",
        **DEBT_RATIOS.columns,
    },
    **_QUARTERLY_LAYOUT,
)
CASHFLOW_RATIO = TableSpec(
    "cashflow_ratio",
    {
        **_COMPANY_PERIOD_COLUMNS,
        "company_name": "string",
        **_columns_of_type(AMOUNT, "operating_cashflow current_liabilities"),
        "cashflow_ratio": "decimal(20,4)",
    },
    lineage={"created_at": "timestamp"},
    **_QUARTERLY_LAYOUT,
)
DIVIDEND_YIELD = TableSpec(
    "dividend_yield",
    {
        "ex_dividend_date": "date",
        "stock_code": "string",
        "pre_ex_dividend_close_price": PRICE,
        "rights_dividend_value": DIVIDEND,
        "dividend_yield": "double",
    },
)
COMBINED_YIELD = TableSpec(
    "combined_yield",
    {"stock_code": "string", **DIVIDEND_YIELD.columns, "source": "string"},
    key=STOCK_EX_DATE,
)
YIELD_PORTFOLIOS = TableSpec(
    "yield_portfolios",
    {
        **_columns_of_type("int", "hold_year portfolio"),
        "stock_code": "string",
        **_columns_of_type("double", "mean_yield factor"),
    },
    key=("hold_year", "stock_code"),
)
CONSISTENT_YIELD = TableSpec(
    "consistent_yield",
    {
        "format_year": "timestamp_ntz",
        "stock_code": "string",
        "avg_dividend_yield": "double",
    },
    key=("format_year", "stock_code"),
)
FILL_DIVIDEND = TableSpec(
    "fill_dividend",
    {
        "stock_code": "string",
        "ex_dividend_date": "date",
        "fill_result": "boolean",
        "trading_days": "int",
    },
    order=STOCK_EX_DATE,
)
COMPACT_PRICES = TableSpec(
    "compact_prices",
    {**STOCK_PRICES.columns, "n_rows": "bigint"},
    key=STOCK_DAY,
    partitioning=BY_MONTH,
    order=STOCK_PRICES.order,
)
TRADED_STOCK_SKETCHES = TableSpec(
    "traded_stock_sketches",
    {"month_start": "date", "sketch": "binary"},
    key=("month_start",),
)

# Fitted model outputs.

CLUSTER_CENTRES = TableSpec(
    "cluster_centres",
    {
        "cluster_id": "int",
        "n_companies": "bigint",
        **_columns_of_type("double", "debt_share liquid_share short_debt_share"),
    },
    key=("cluster_id",),
)
FACTOR_SERIES = TableSpec(
    "factor_series", {"factor": "int", "record_date": "date", "value": "double"}
)
FACTOR_LOADINGS = TableSpec(
    "factor_loadings", {"factor": "int", "stock_code": "string", "loading": "double"}
)
INDUSTRY_NORMS = TableSpec(
    "industry_norms",
    {
        **_columns_of_type("string", "industry measure"),
        **_columns_of_type("double", "level spread_between spread_within"),
    },
    key=("industry", "measure"),
)

# Tables maintained by streaming jobs.

DIVIDEND_RECOVERY = TableSpec(
    "dividend_recovery",
    {
        "stock_code": "string",
        "ex_dividend_date": "date",
        "pre_ex_dividend_close_price": PRICE,
        "fill_result": "boolean",
        "trading_days": "int",
        "fill_date": "date",
    },
    key=(*STOCK_EX_DATE, "pre_ex_dividend_close_price"),
    lineage=_columns_of_type("date", "first_quote_date first_hit"),
    partitioning=BY_EX_YEAR,
    order=("stock_code",),
)
MARKET_DATES = TableSpec("market_dates", {"record_date": "date"}, key=("record_date",))
STOCK_MOVES = TableSpec(
    "stock_moves",
    {
        "record_date": "date",
        "stock_code": "string",
        **_columns_of_type("boolean", "rose fell"),
        "amount": "double",
    },
    partitioning=BY_MONTH,
    order=("record_date",),
)
MARKET_BREADTH = TableSpec(
    "market_breadth",
    {
        "record_date": "date",
        **_columns_of_type("bigint", "n_stocks n_up n_down"),
        "turnover": "double",
    },
    key=("record_date",),
)

# Load metadata, audit and quarantine tables.

ERROR_LOG = TableSpec(
    "error_log",
    {
        "table_name": "string",
        "document_id": "bigint",
        **_columns_of_type("string", "reason missing_headers"),
        "logged_at": "timestamp_ntz",
        "error_message": "string",
    },
    key=("table_name", "document_id", "reason"),
)
PROCESSED_FILES = TableSpec(
    "finished_files",
    {
        **_columns_of_type("string", "scope path"),
        **_columns_of_type("bigint", "size modified"),
    },
)
LOADED_PAGES = TableSpec(
    "loaded_pages", {"scope": "string", **_PAGE_LINEAGE}, key=("scope", "page_id")
)
LOADED_QUOTE_FILES = TableSpec(
    "loaded_quote_files",
    {"file_id": "bigint", "fetched_at": "timestamp"},
    key=("file_id",),
)
EXPORTED_PAGES = TableSpec(
    "exported_pages", {**_PAGE_LINEAGE, "export": "string"}, key=("page_id",)
)
RUN_TOTALS = TableSpec(
    "run_totals",
    {
        "run_date": "date",
        "table_name": "string",
        "row_count": "bigint",
        "control_total": "double",
    },
    key=("run_date", "table_name"),
)
QUARANTINED_ANNOUNCEMENTS = TableSpec(
    "quarantined_announcements", {**DIVIDEND_ANNOUNCEMENTS.columns, "reason": "string"}
)
QUARANTINED_BALANCE_SHEETS = TableSpec(
    "quarantined_balance_sheets",
    {**BALANCE_SHEET.columns, "reason": "string"},
    **_QUARTERLY_LAYOUT,
)
TABLES_LOADED_BY_PERIOD = (
    BALANCE_SHEET,
    CASHFLOW_STATEMENT,
    INCOME_STATEMENT,
    BALANCE_SHEET_RAW,
    CASHFLOW_RAW,
)


def status_table(loaded: TableSpec) -> TableSpec:
    """Return the spec of the table that tracks which markets and periods had a valid page for `loaded`.

    It is partitioned by period if `loaded` is partitioned, and otherwise rebuilt along with it.
    """
    return TableSpec(
        f"{loaded.name}_status",
        {
            **_columns_of_type("string", "market kind"),
            **_columns_of_type("int", "year quarter"),
            "n_pages": "bigint",
            "status": "string",
            "n_rows": "bigint",
        },
        key=("market", "kind", *PERIOD),
        partitioning=BY_PERIOD if loaded.partitioning else None,
    )


def parsed_tables(loaded: TableSpec) -> TableSpec:
    """Return the staging table spec for `loaded`: parsed cells of the latest valid page per market and period."""
    columns = {
        "market": "string",
        **_columns_of_type("int", "year quarter"),
        "headers": "array<string>",
    }
    return TableSpec(
        f"{loaded.name}_cells",
        {**columns, "rows": "array<array<string>>"},
        lineage=_PAGE_LINEAGE,
        snapshot_of=("market", *PERIOD),
    )


def page_ledger(loaded: TableSpec) -> TableSpec:
    """Return the spec of the table that records each statement page processed for `loaded` and its outcome."""
    metadata_columns = {
        name: sql_type
        for name, sql_type in STATEMENT_PAGES.columns.items()
        if name != "body"
    }
    return TableSpec(
        f"{loaded.name}_pages",
        {**metadata_columns, "fault": "string", "n_rows": "int"},
        key=("page_id",),
    )
