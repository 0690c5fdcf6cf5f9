"""Test that commit cost and folder count stay bounded as a table's version history grows."""

import json
import math
from collections import Counter
from dataclasses import replace

import pytest

from tests.landing import list_warehouse_paths
from tests.support import table, collect_tuples
from yieldmill.files import Folder
from yieldmill.schemas import DEBT_RATIOS, INDUSTRY
from yieldmill.warehouse import Warehouse, select_folders_to_compact


def add_versions(table_dir, last):
    """Simulate a long version history by copying version 0 to versions 1 through `last`."""
    first_version = json.loads((table_dir / "versions/00000000.json").read_text())
    for number in range(1, last + 1):
        (table_dir / f"versions/{number:08d}.json").write_text(
            json.dumps(first_version | {"number": number})
        )


@pytest.fixture
def file_operations(monkeypatch):
    counts = Counter()

    def count_calls(name, method):
        return lambda *args: counts.update([name]) or method(*args)

    for name in ("has", "names", "read_json", "write_json"):
        monkeypatch.setattr(Folder, name, count_calls(name, getattr(Folder, name)))
    return counts


def test_append_file_operations_stay_bounded_at_5000_versions(
    spark, tmp_path, file_operations
):
    def count_append_operations():
        file_operations.clear()
        Warehouse(spark, tmp_path)[INDUSTRY].append(table(spark, INDUSTRY, [{}]))
        return dict(file_operations)

    industry_table = Warehouse(spark, tmp_path)[INDUSTRY]
    baseline = count_append_operations()
    add_versions(tmp_path / INDUSTRY.name, 4999)
    assert count_append_operations()["has"] < 50
    # The version pointer is the only additional file read.
    assert (
        count_append_operations() == baseline | {"read_json": 2}
        and industry_table.version().number == 5001
    )
    assert (
        baseline["read_json"] == baseline["write_json"] == 1 and "names" not in baseline
    )


def test_open_table_reads_only_version_files_from_other_writers(
    spark, warehouse, file_operations
):
    df = table(spark, DEBT_RATIOS, [{"stock_code": "a", "year": 113, "quarter": 1}])
    for _ in range(2):
        warehouse[DEBT_RATIOS].upsert(df)
    assert file_operations["read_json"] == 0
    Warehouse(spark, warehouse.path)[DEBT_RATIOS].append(df)
    file_operations.clear()
    assert (
        warehouse[DEBT_RATIOS].read().count() == 2 and file_operations["read_json"] == 1
    )


@pytest.mark.parametrize("spec", [DEBT_RATIOS, INDUSTRY])
def test_empty_append_creates_no_folder_or_version(spark, warehouse, spec):
    df = table(
        spark,
        spec,
        [{"year": 113, "quarter": 1, "stock_code": "a", "industry_code": "01"}],
    )
    warehouse[spec].append(df)
    paths_before = list_warehouse_paths(warehouse)
    warehouse[spec].append(df.limit(0))
    warehouse[spec].append_new(df, df.columns[:1])
    assert list_warehouse_paths(warehouse) == paths_before


def test_compaction_bounds_folder_count_and_write_amplification():
    folder_sizes = {}
    total_rewritten = 0
    n_appends = 100_000
    for number in range(n_appends):
        folder_sizes[f"appended {number}"] = 1
        if len(folder_sizes) > 16:
            folder_sizes[f"merged {number}"] = compacted_size = sum(
                map(folder_sizes.pop, select_folders_to_compact(folder_sizes, 16))
            )
            total_rewritten += compacted_size
        assert len(folder_sizes) <= 16
    assert total_rewritten < n_appends * math.log2(n_appends)


def test_compaction_preserves_concurrent_appends_and_yields_to_concurrent_compaction(
    spark, warehouse, monkeypatch
):
    industry_table = warehouse[INDUSTRY]
    concurrent_writer = Warehouse(spark, warehouse.path)[INDUSTRY]
    original_write = industry_table._write

    def compact_during(concurrent_action):
        monkeypatch.setattr(
            industry_table,
            "_write",
            lambda df: (original_write(df), concurrent_action())[0],
        )
        industry_table.consolidate(max_folders=1)
        return collect_tuples(industry_table.read(), "industry_code"), len(
            industry_table.version().folders
        )

    a, b, c = (table(spark, INDUSTRY, [{"industry_code": code}]) for code in "abc")
    concurrent_writer.append(a)
    concurrent_writer.append(b)
    assert compact_during(lambda: concurrent_writer.append(c)) == (
        [("a",), ("b",), ("c",)],
        2,
    )
    assert compact_during(lambda: concurrent_writer.consolidate(max_folders=1)) == (
        [("a",), ("b",), ("c",)],
        1,
    )
