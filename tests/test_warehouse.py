from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import sort_rows, table, collect_tuples
from yieldmill.files import Folder
from yieldmill.periods import Period
from yieldmill.schemas import DEBT_RATIOS, FILL_DIVIDEND, INDUSTRY, STOCK_PRICES
from yieldmill.session import SHARED_FOLDER_SETTING, new_scratch_path
from yieldmill.sinks.csv_folder import CsvFolder, new_export_name
from yieldmill.sources.tables import scan_table
from yieldmill.warehouse import Warehouse, scratch_warehouse


def create_debt_ratios(spark, *rows):
    columns = "stock_code", "quarter", "current_ratio"
    return table(
        spark,
        DEBT_RATIOS,
        [dict(zip(columns, row, strict=True)) for row in rows],
        year=113,
    )


def collect_current_ratios(df):
    return collect_tuples(df, "stock_code", "quarter", "current_ratio")


def with_failing_column(df):
    return df.withColumn("current_ratio", raise_error("lost").cast("decimal(20,2)"))


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse[DEBT_RATIOS].read()
    assert df.isEmpty() and dict(df.dtypes) == DEBT_RATIOS.columns


def test_reload_preserves_schema_and_replace_overwrites_it(spark, warehouse):
    df = spark.createDataFrame(
        [("extra", "cement", 1)],
        "other string, industry_name string, industry_code int",
    )
    warehouse[INDUSTRY].reload(df)
    assert collect_tuples(warehouse[INDUSTRY].read()) == [("1", "cement")]
    warehouse[INDUSTRY].replace(df)
    assert warehouse[INDUSTRY].read().dtypes == df.dtypes
    assert len(warehouse[INDUSTRY].unused_folders()) == 1


@pytest.mark.parametrize("write", ["replace", "reload", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse[DEBT_RATIOS].append(create_debt_ratios(spark, ("a", 1, 1)))
    with pytest.raises(PySparkException, match="lost"):
        getattr(warehouse[DEBT_RATIOS], write)(
            with_failing_column(create_debt_ratios(spark, ("a", 1, 2)))
        )
    assert collect_current_ratios(
        Warehouse(spark, warehouse.path)[DEBT_RATIOS].read()
    ) == [("a", 1, 1)]


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshots(
    spark, warehouse
):
    ratios_table = warehouse[DEBT_RATIOS]
    ratios_table.append(
        create_debt_ratios(spark, ("a", 1, 1), ("a", 2, 2), ("b", 2, 3))
    )
    snapshot_df = ratios_table.read()
    q1_files = ratios_table.read([1131]).inputFiles()
    ratios_table.upsert(create_debt_ratios(spark, ("a", 2, None), ("c", 2, 5)))
    assert collect_current_ratios(ratios_table.read()) == [
        ("a", 1, 1),
        ("a", 2, None),
        ("b", 2, 3),
        ("c", 2, 5),
    ]
    assert ratios_table.read([1131]).inputFiles() == q1_files
    assert collect_current_ratios(snapshot_df) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 2, 3),
    ]


@pytest.mark.parametrize("inherited", [False, True])
def test_replace_periods_clears_partitions_with_no_incoming_rows(
    spark, warehouse, tmp_path, inherited
):
    df = create_debt_ratios(spark, ("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("a", 4, 4))
    if inherited:
        df.write.parquet(DEBT_RATIOS.path_in(tmp_path))
        warehouse.inherit(tmp_path, DEBT_RATIOS)
    else:
        warehouse[DEBT_RATIOS].append(df)
    warehouse[DEBT_RATIOS].replace_periods(
        create_debt_ratios(spark), Period(113, 4), Period(113, 4)
    )
    warehouse[DEBT_RATIOS].replace_periods(
        create_debt_ratios(spark, ("b", 2, 9)), None, Period(113, 2)
    )
    assert collect_current_ratios(warehouse[DEBT_RATIOS].read()) == [
        ("a", 3, 3),
        ("b", 2, 9),
    ]
    assert not inherited or scan_table(spark, tmp_path, DEBT_RATIOS).count() == 4


def test_querying_and_inheriting_leave_source_warehouse_unchanged(spark, warehouse):
    warehouse[DEBT_RATIOS].append(create_debt_ratios(spark, ("a", 1, 1)))
    clone = scratch_warehouse(spark).inherit(warehouse.path, DEBT_RATIOS)
    clone[DEBT_RATIOS].upsert(create_debt_ratios(spark, ("b", 1, 2)))
    assert collect_current_ratios(clone[DEBT_RATIOS].read()) == [
        ("a", 1, 1),
        ("b", 1, 2),
    ]
    assert collect_current_ratios(scan_table(spark, warehouse.path, DEBT_RATIOS)) == [
        ("a", 1, 1)
    ]


def test_append_retries_after_commit_conflict(spark, warehouse, monkeypatch):
    def publish_after_concurrent_commit(version):
        monkeypatch.undo()
        Warehouse(spark, warehouse.path)[DEBT_RATIOS].append(
            create_debt_ratios(spark, ("rival", 1, 1))
        )
        warehouse[DEBT_RATIOS]._log.publish(version)

    monkeypatch.setattr(
        warehouse[DEBT_RATIOS]._log, "publish", publish_after_concurrent_commit
    )
    warehouse[DEBT_RATIOS].append(create_debt_ratios(spark, ("a", 1, 1)))
    assert collect_current_ratios(warehouse[DEBT_RATIOS].read()) == [
        ("a", 1, 1),
        ("rival", 1, 1),
    ]


def test_write_json_rejects_overwrite_and_leaves_no_temp_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("version", 1)
    assert [path.name for path in tmp_path.iterdir()] == ["version"]
    with pytest.raises(FileExistsError):
        folder.write_json("version", 2)
    assert folder.read_json("version") == 1


def test_concurrent_writers_lose_no_commits(spark, warehouse):
    barrier = Barrier(4, timeout=60)
    empty_df = table(spark, INDUSTRY, [])

    def append_repeatedly(writer_id):
        barrier.wait()
        industry_table = Warehouse(spark, warehouse.path)[INDUSTRY]
        for number in range(10):
            # Stub out the data write so all four writers reach each commit at the same time.
            industry_table._write = lambda _, folder=f"{writer_id}-{number}": (
                barrier.wait(),
                {folder: None},
            )[1]
            industry_table.append(empty_df)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_repeatedly, range(4)))
    assert len(warehouse[INDUSTRY].version().folders) == 40


@pytest.mark.parametrize("spec", [DEBT_RATIOS, INDUSTRY])
def test_compaction_merges_folders_and_preserves_rows(spark, warehouse, spec):
    for _ in range(3):
        warehouse[spec].append(table(spark, spec, [{"year": 113, "quarter": 1}]))
    warehouse[spec].consolidate(max_folders=2)
    assert (len(warehouse[spec].version().folders), warehouse[spec].read().count()) == (
        1,
        3,
    )


def test_read_dates_prunes_month_partitions(spark, warehouse):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 20), date(2024, 3, 1)]
    warehouse[STOCK_PRICES].append(
        table(spark, STOCK_PRICES, [{"record_date": day} for day in days])
    )
    df = warehouse[STOCK_PRICES].read_dates(date(2024, 2, 1), date(2024, 2, 10))
    assert collect_tuples(df, "record_date") == [(date(2024, 2, 1),)]
    assert all("month=202402" in path for path in df.inputFiles())


def test_ordered_table_is_sorted_across_files(spark, warehouse, many_partitions):
    codes = [f"{n * 37 % 100:04d}" for n in range(100)]
    warehouse[FILL_DIVIDEND].reload(
        table(spark, FILL_DIVIDEND, [{"stock_code": code} for code in codes])
    )
    files = sorted(warehouse[FILL_DIVIDEND].read().inputFiles())
    assert len(files) > 1
    assert [
        row.stock_code for path in files for row in spark.read.parquet(path).collect()
    ] == sorted(codes)


def test_scratch_path_uses_configured_shared_folder(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_scratch_path_requires_shared_folder_except_in_local_mode(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(
        "yieldmill.session.SHARED_FOLDER_SETTING", "a.setting.that.is.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="all executors share"
    ):
        patch.setattr(spark.sparkContext, "master", "yarn")
        new_scratch_path(spark)
    assert new_scratch_path(spark).startswith(checkpoint_dirs[0])


def test_inherit_raises_for_missing_table(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match=DEBT_RATIOS.name):
        warehouse.inherit(tmp_path, DEBT_RATIOS)


def test_csv_round_trip_preserves_special_characters_and_accepts_bom(spark, tmp_path):
    rows = [
        ("0050", 'say "1,050"'),
        ("#7", "two\nlines"),
        (" 8", "back\\slash\\"),
        ("9", None),
        ("台泥", "a\r\nb"),
    ]
    folder = CsvFolder(spark, str(tmp_path), ["code", "text"])
    assert folder.read().isEmpty()
    folder.export(
        spark.createDataFrame(rows, "code string, text string"),
        name := new_export_name(),
    )
    (tmp_path / "by_hand.csv").write_text(
        "0001,股利\r\n0002,\r\n", encoding="utf-8-sig"
    )
    assert collect_tuples(folder.read(), "code", "text") == sort_rows(
        [*rows, ("0001", "股利"), ("0002", None)]
    )
    assert collect_tuples(folder.read([name]), "export") == [(name,)] * len(rows)
