"""Tests for the built-in queries against their reference SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pyarrow.compute as pc
import pytest

from gridcarbon.cli import available_queries
from gridcarbon.operators import joins
from gridcarbon.queries import loading
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_table, run_sql, write_tables

QUERIES = available_queries()
SQL_WITHOUT_IDS = {
    "ingest_rolling_window": loading.READINGS_AFTER_PULLS_WITHOUT_IDS_SQL,
    "sync_from_api_pages": loading.READINGS_FROM_PAGES_WITHOUT_IDS_SQL,
    "restore_from_export": loading.RESTORED_READINGS_WITHOUT_IDS_SQL,
}
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
} | SQL_WITHOUT_IDS

QUERIES_REQUIRING_FALLBACK = (
    "transform_build",
    "refresh_end_to_end",
    "hourly_intensity",
    "quality_report",
    "factor_restatement",
    "charging_footprint",
)
CASES = [
    *product(["small_data", "awkward_data", "empty_data"], SQL_BY_QUERY),
    *product(
        ["data_without_fallback"],
        [*QUERIES_REQUIRING_FALLBACK, "strict_emissions_by_region_hour"],
    ),
]


@pytest.fixture(scope="module")
def data_without_fallback(tmp_path_factory):
    tables = generate_edge_case_tables()
    factors = [
        row for row in tables["emission_factors"] if row["fuel_type_name"] != "Other"
    ]
    tables["emission_factors"] = factors
    return write_tables(tmp_path_factory.mktemp("no_fallback"), tables)


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases to a thread pool up front and yield their futures.

    Small Spark jobs spend most of their time waiting, so several run concurrently.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for item in request.session.items:
            if item.function is test_result_matches_sql:
                tables, name = (
                    item.callspec.params["tables"],
                    item.callspec.params["name"],
                )
                futures[tables, name] = pool.submit(
                    run_query, name, request.getfixturevalue(tables)
                )
        yield futures
        for future in futures.values():
            future.cancel()


def assert_matches_sql(result, query_name, data_dir):
    if query_name in SQL_WITHOUT_IDS:
        assert pc.count_distinct(result["id"]).as_py() == len(result)
        result = result.drop(["id"])
    assert_same_table(result, run_sql(data_dir, SQL_BY_QUERY[query_name]))


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_result_matches_sql(request, results, tables, name):
    result = results[tables, name].result()
    assert_matches_sql(result, name, request.getfixturevalue(tables))
    if tables == "awkward_data":
        assert len(result) > 0


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_BY_QUERY.keys()))
def test_approximate_and_ml_queries_handle_empty_tables(spark, empty_data, name):
    expected = [(None, 0, 0)] if name == "approx_distinct_readings" else []
    assert QUERIES[name](spark, empty_data).collect() == expected


@pytest.mark.parametrize(
    "name",
    [
        "charging_footprint",
        "factor_restatement",
        "generation_spikes",
        "ingest_rolling_window",
        "intensity_at_plug_in",
        "intensity_clipped_bounds",
        "restore_from_export",
    ],
)
def test_result_matches_sql_with_broadcast_disabled(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        QUERIES[name](session, awkward_data).toArrow(), name, awkward_data
    )
