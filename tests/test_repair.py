"""Test balance sheet repair on synthetic data against a row-by-row reference implementation."""

from collections import Counter
from decimal import Decimal
from itertools import product

from tests.support import table, collect_tuples
from yieldmill.schemas import (
    BALANCE_SHEET,
    REPAIRED_BALANCE_SHEETS,
    QUARANTINED_BALANCE_SHEETS,
)
from yieldmill.statements.repair import (
    AMOUNT_COLUMNS,
    repair_sheets,
    store_repairs,
    unresolved_sheets,
)

COMPLETE_AMOUNTS = [40, 60, 100, 20, 10, 30, 70]


def create_balance_sheets(spark, *amounts, quarter=1):
    rows = [
        {"stock_code": f"{n:05d}", **dict(zip(AMOUNT_COLUMNS, row, strict=True))}
        for n, row in enumerate(amounts)
    ]
    return table(spark, BALANCE_SHEET, rows, year=113, quarter=quarter)


def repaired(stored):
    amounts = [amount or None for amount in stored]
    identities = [(2, 0, 1), (5, 3, 4), (2, 5, 6)]
    while solvable := [
        indices
        for indices in identities
        if [amounts[i] for i in indices].count(None) == 1
    ]:
        total_index, *component_indices = solvable[0]
        component_sum = sum(amounts[i] or 0 for i in component_indices)
        missing_index = next(i for i in solvable[0] if amounts[i] is None)
        amounts[missing_index] = (
            component_sum
            if missing_index == total_index
            else amounts[total_index] - component_sum
        )
    if (
        None in amounts
        or any(abs(amounts[a] - amounts[b] - amounts[c]) > 1 for a, b, c in identities)
        or any(new < 0 and not old for old, new in zip(stored[:6], amounts))
    ):
        return *stored, "unresolved", 0
    n_changed = sum(old != new for old, new in zip(stored, amounts))
    return *amounts, "repaired" if n_changed else "sound", n_changed


def test_repair_handles_all_missing_value_patterns_and_is_idempotent_on_amounts(spark):
    base_rows = [
        COMPLETE_AMOUNTS,
        [40, 61, 100, 20, 10, 31, 68],
        [40, -5, 35, 50, 0, 50, -15],
        [100, 0, 100, 0, 0, 0, 100],
    ]
    input_rows = [
        row
        for base in base_rows
        for row in product(*({amount, 0, None} for amount in base))
    ]
    repaired_df = repair_sheets(create_balance_sheets(spark, *input_rows))
    actual = [
        row[1:]
        for row in collect_tuples(
            repaired_df, "stock_code", *AMOUNT_COLUMNS, "status", "n_changed"
        )
    ]
    assert (
        actual == list(map(repaired, input_rows))
        and len(Counter(row[-2] for row in actual)) == 3
    )
    assert [
        row[1:]
        for row in collect_tuples(
            repair_sheets(repaired_df), "stock_code", *AMOUNT_COLUMNS
        )
    ] == [row[:-2] for row in actual]


def test_ratios_use_repaired_amounts_even_beyond_stored_precision(spark):
    max_amount = Decimal("999999999999999999.99")
    repaired_df = repair_sheets(
        create_balance_sheets(
            spark,
            [40, 60, 0, 0, 10, 30, 70],
            [max_amount, max_amount, 0, max_amount, 0, max_amount, 0],
            [0] * 7,
        )
    )
    assert collect_tuples(
        repaired_df,
        "stock_code",
        "total_assets",
        "debt_to_assets_ratio",
        "current_ratio",
    ) == [
        ("00000", 100, 30, 200),
        ("00001", 2 * max_amount, 50, 100),
        ("00002", 0, 0, 0),
    ]


def test_unresolved_sheets_report_failure_reason(spark):
    balance_df = create_balance_sheets(
        spark,
        COMPLETE_AMOUNTS,
        [0, None, *COMPLETE_AMOUNTS[2:]],
        [400, *COMPLETE_AMOUNTS[1:]],
        [140, 0, *COMPLETE_AMOUNTS[2:]],
    )
    assert collect_tuples(
        unresolved_sheets(balance_df), "stock_code", "current_assets", "reason"
    ) == [
        ("00001", 0, "amounts_missing"),
        ("00002", 400, "identity_broken"),
        ("00003", 140, "negative_amount"),
    ]


def test_restated_sheet_is_removed_from_quarantine_without_rewriting_other_partitions(
    spark, warehouse
):
    invalid_amounts = [400, *COMPLETE_AMOUNTS[1:]]
    quarantine = warehouse[QUARANTINED_BALANCE_SHEETS]
    warehouse[BALANCE_SHEET].append(
        create_balance_sheets(spark, invalid_amounts).union(
            create_balance_sheets(
                spark, invalid_amounts, [0, *COMPLETE_AMOUNTS[1:]], quarter=2
            )
        )
    )
    previous_version = store_repairs(warehouse).version().number
    assert collect_tuples(quarantine.read(), "quarter") == [(1,), (2,)]
    warehouse[BALANCE_SHEET].upsert(create_balance_sheets(spark, COMPLETE_AMOUNTS))
    assert store_repairs(warehouse).changed_since(previous_version) == {
        1131
    } and collect_tuples(quarantine.read(), "quarter") == [(2,)]
    assert collect_tuples(warehouse[REPAIRED_BALANCE_SHEETS].read(), "status") == [
        ("repaired",),
        ("sound",),
        ("unresolved",),
    ]
    assert collect_tuples(warehouse[BALANCE_SHEET].read(), "current_assets") == [
        (0,),
        (40,),
        (400,),
    ]
