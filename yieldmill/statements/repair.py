"""Use accounting identities to derive balance-sheet amounts that were loaded as 0 or null.

A renamed header on one page loses total assets, and therefore debt ratios, for a whole market. The source table is
not modified; repaired sheets are written to a separate table, and unrepairable ones are quarantined for review.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from yieldmill.schemas import (
    BALANCE_SHEET,
    COMPANY_PERIOD,
    REPAIRED_AMOUNT,
    REPAIRED_BALANCE_SHEETS,
    QUARANTINED_BALANCE_SHEETS,
)
from yieldmill.session import run_concurrently
from yieldmill.statements.ratios import with_debt_ratios
from yieldmill.warehouse import Table, Warehouse

# Each identity is a total and its two components, listed in the order they are tried.
IDENTITIES = (
    ("total_assets", "current_assets", "non_current_assets"),
    ("total_liabilities", "current_liabilities", "non_current_liabilities"),
    ("total_assets", "total_liabilities", "total_equity"),
)
AMOUNT_COLUMNS = [
    name
    for name, sql_type in REPAIRED_BALANCE_SHEETS.columns.items()
    if sql_type == REPAIRED_AMOUNT
]

# Reported amounts are individually rounded to thousands, so an identity may be off by this much.
TOLERANCE = 1

SOUND = "sound"
REPAIRED = "repaired"
UNRESOLVED = "unresolved"


def repair_sheets(balance: DataFrame) -> DataFrame:
    """Repair each sheet and return its seven amounts, `status`, number of changed amounts and two debt ratios.

    An amount is missing if it is null or 0. Each step solves the first identity with exactly one missing amount, which
    then counts as known even if it is 0. If the result passes validation, the sheet is `repaired`, or `sound` if no
    amount changed. Otherwise it is `unresolved` and keeps all its stored amounts; `unresolved_sheets` gives the
    reason. The repair is idempotent with respect to the amounts.
    """
    is_resolved = isnull("reason")
    amounts = {
        name: when(is_resolved, _known(name)).otherwise(col(name).cast(REPAIRED_AMOUNT))
        for name in AMOUNT_COLUMNS
    }
    n_changed = when(
        is_resolved,
        _count_true(~_known(name).eqNullSafe(col(name)) for name in AMOUNT_COLUMNS),
    ).otherwise(0)
    status = (
        when(~is_resolved, UNRESOLVED)
        .when(col("n_changed") > 0, REPAIRED)
        .otherwise(SOUND)
    )
    repaired = _repair_and_validate(
        balance.select(*COMPANY_PERIOD, *AMOUNT_COLUMNS)
    ).withColumns({**amounts, "n_changed": n_changed})
    return with_debt_ratios(repaired.withColumn("status", status)).select(
        *REPAIRED_BALANCE_SHEETS.columns
    )


def unresolved_sheets(balance: DataFrame) -> DataFrame:
    """Return the unrepairable sheets as stored, each with the first `reason` that applies.

    The reason is `amounts_missing` if too few amounts are present to derive the rest, `identity_broken` if they are
    inconsistent, and `negative_amount` if a derived asset or liability would be negative.
    """
    return (
        _repair_and_validate(balance)
        .where("reason IS NOT NULL")
        .select(*balance.columns, "reason")
    )


def store_repairs(warehouse: Warehouse) -> Table:
    """Incrementally refresh the repaired and quarantine tables for the periods whose balance sheets have changed.

    This also removes a sheet from quarantine once a later filing corrects it.
    """
    balance_table = warehouse[BALANCE_SHEET]

    def refresh_table(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        with table.catching_up("all", balance_table) as changed_periods:
            if changed_periods is None:
                table.reload(transform(balance_table.read()))
            elif changed_periods:
                table.replace_partitions(
                    transform(balance_table.read(changed_periods)), changed_periods
                )

    run_concurrently(
        warehouse.spark,
        lambda: refresh_table(warehouse[REPAIRED_BALANCE_SHEETS], repair_sheets),
        lambda: refresh_table(warehouse[QUARANTINED_BALANCE_SHEETS], unresolved_sheets),
    )
    return warehouse[REPAIRED_BALANCE_SHEETS]


def _repair_and_validate(balance: DataFrame) -> DataFrame:
    """Add `known_*` columns with the stored or derived amounts, and a `reason` for sheets that fail validation."""
    sheets = balance.withColumns(
        {
            f"known_{name}": nullifzero(name).cast(REPAIRED_AMOUNT)
            for name in AMOUNT_COLUMNS
        }
    )
    # Each identity derives at most one amount, so one iteration per identity is enough.
    for _ in IDENTITIES:
        # A single-row generator stops Catalyst from inlining each iteration's expressions into all later ones.
        sheets = sheets.select(
            *balance.columns, inline(array(struct(*_derive_next_amount())))
        )
    residuals = [
        F.abs(_known(total) - _known(first) - _known(second))
        for total, first, second in IDENTITIES
    ]
    derived = [
        when(zeroifnull(name) == 0, _known(name))
        for name in AMOUNT_COLUMNS
        if name != "total_equity"
    ]
    reason = (
        when(_count_missing(AMOUNT_COLUMNS) > 0, "amounts_missing")
        .when(greatest(*residuals) > TOLERANCE, "identity_broken")
        .when(least(*derived) < 0, "negative_amount")
    )
    return sheets.withColumn("reason", reason)


def _derive_next_amount() -> list[Column]:
    """Return the `known_*` columns after solving the first identity with exactly one missing amount."""
    solvable_index = coalesce(
        *(
            when(_count_missing(names) == 1, index)
            for index, names in enumerate(IDENTITIES)
        )
    )
    candidates = {name: [_known(name)] for name in AMOUNT_COLUMNS}
    for index, names in enumerate(IDENTITIES):
        total, first, second = map(_known, names)
        for name, value in zip(
            names, (first + second, total - second, total - first), strict=True
        ):
            candidates[name].append(
                when(solvable_index == index, value.cast(REPAIRED_AMOUNT))
            )
    return [
        coalesce(*values).alias(f"known_{name}") for name, values in candidates.items()
    ]


def _known(name: str) -> Column:
    return col(f"known_{name}")


def _count_missing(names: Iterable[str]) -> Column:
    return _count_true(_known(name).isNull() for name in names)


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
