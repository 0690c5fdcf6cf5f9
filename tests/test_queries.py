"""Compare catalog queries that have exact results with independent reference implementations on the sample tables."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from yieldmill import catalog
from yieldmill.plain_sql import has_plain_sql, load_plain_sql

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def runs():
    return {}


@pytest.fixture
def result_of(request, spark, runs):
    """Provide cached query results. A test's first case runs the queries for all its selected cases concurrently."""

    def get_result(name, folder):
        test_func = request.function
        if test_func not in runs:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                runs[test_func] = {
                    query_name: pool.submit(
                        _run_query, QUERIES[query_name], spark, folder
                    )
                    for query_name in query_names
                }
        return runs[test_func][name].result()

    return get_result


def _run_query(query, spark, folder):
    return collect_dicts(query(spark, folder).drop("error_message"))


@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
def test_query_matches_plain_sql(result_of, data_dir, name):
    assert_same_rows(result_of(name, data_dir), run_sql(data_dir, load_plain_sql(name)))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(brute_force, name)]
)
def test_load_matches_brute_force_reference(result_of, data_dir, name):
    assert_same_rows(result_of(name, data_dir), getattr(brute_force, name)(data_dir))


def copy_with_replaced_tables(data_dir, folder, **replacements):
    """Copy the input tables to `folder`, replacing the rows of the tables named in `replacements`."""
    for spec in INPUT_TABLES:
        source = f"{data_dir}/{spec.name}.parquet"
        target = folder / f"{spec.name}.parquet"
        if spec.name in replacements:
            pq.write_table(
                pa.Table.from_pylist(replacements[spec.name], pq.read_schema(source)),
                target,
            )
        else:
            shutil.copyfile(source, target)
    return folder


def test_notices_to_yields_matches_sql_on_loaded_announcements(
    spark, data_dir, tmp_path
):
    reference_dir = copy_with_replaced_tables(
        data_dir,
        tmp_path,
        dividend_announcements=brute_force.announcements_load(data_dir),
    )
    assert_same_rows(
        collect_dicts(QUERIES["notices_to_yields"](spark, data_dir)),
        run_sql(reference_dir, load_plain_sql("combined_yield")),
    )


def test_dividend_pages_to_payers_matches_sql_on_exported_history(
    spark, data_dir, tmp_path
):
    reference_dir = copy_with_replaced_tables(
        data_dir,
        tmp_path,
        dividend_history=brute_force.dividend_history_export(data_dir),
    )
    expected = run_sql(reference_dir, load_plain_sql("consistent_yield"))
    assert_same_rows(
        collect_dicts(QUERIES["dividend_pages_to_payers"](spark, data_dir)), expected
    )


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    return str(
        copy_with_replaced_tables(
            sample_dir,
            tmp_path_factory.mktemp("empty"),
            **{spec.name: [] for spec in INPUT_TABLES},
        )
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result_of, empty_dir, name):
    expected_row_counts = {
        "full_refresh_run": 17,
        "second_day_refresh": 34,
        "fill_dividend_sensitivity": 6,
        "return_factors": 3,
    }
    assert len(result_of(name, empty_dir)) == expected_row_counts.get(name, 0)
