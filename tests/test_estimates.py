"""Tests comparing sketch-based estimates with exact results."""

from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql.functions import rand
from pytest import approx

from gridcarbon.monitoring.feed import distinct_readings
from gridcarbon.operators.records import valid_records
from gridcarbon.queries import monitoring
from gridcarbon.queries.inputs import InputTables
from gridcarbon.schemas import KEY_COLUMNS
from tests.support import collect_as_dict


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, values, quantile, tolerance):
    sorted_values, size = np.sort(values), len(values)
    min_rank = max(floor((quantile - tolerance) * size), 1)
    max_rank = min(ceil((quantile + tolerance) * size), size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_intensity_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    hourly_pdf = InputTables(spark, data_dir).generating_hours().toArrow().to_pandas()
    values_by_hour = dict(
        list(
            hourly_pdf.groupby(hourly_pdf.period_utc.dt.hour).carbon_intensity_g_per_kwh
        )
    )
    for row in monitoring.approx_intensity_quantiles(spark, data_dir).collect():
        values = values_by_hour.pop(row.period_hour)
        assert row.hours == len(values)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_within_rank_error(estimate, values, quantile, 0.01)
    assert not values_by_hour


def test_value_quantiles_are_within_0_2_percent_rank_error(spark, data_dir):
    records_pdf = (
        valid_records(InputTables(spark, data_dir).feed()).toArrow().to_pandas()
    )
    values_by_respondent = dict(
        list(records_pdf.value.astype(float).groupby(records_pdf.respondent))
    )
    for row in monitoring.approx_feed_value_quantiles(spark, data_dir).collect():
        values = values_by_respondent.pop(row.respondent)
        assert row.records == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_within_rank_error(estimate, values, quantile, 0.002)
    assert not values_by_respondent


def test_approx_distinct_readings_are_within_five_percent(spark, data_dir):
    keys_pdf = (
        InputTables(spark, data_dir)
        .feed()
        .select(*KEY_COLUMNS)
        .toArrow()
        .to_pandas()
        .dropna()
    )

    def count_by_respondent(pdf):
        return {**pdf.respondent.value_counts(), None: len(pdf)}

    result_df = monitoring.approx_distinct_readings(spark, data_dir)
    assert collect_as_dict(result_df, "respondent", "records") == count_by_respondent(
        keys_pdf
    )
    estimates = collect_as_dict(result_df, "respondent", "distinct_readings")
    assert estimates == approx(
        count_by_respondent(keys_pdf.drop_duplicates()), rel=0.05
    )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    feed_df = spark.range(200_000).selectExpr(
        "string(id) period", "'A' respondent", "'F' fueltype"
    )
    duplicated_df = (
        feed_df.union(feed_df.where("id > 1000"))
        .repartition(5)
        .sortWithinPartitions(rand(1))
    )
    baseline_estimates, estimates_with_duplicates = (
        collect_as_dict(distinct_readings(df), "respondent", "distinct_readings")
        for df in (feed_df, duplicated_df)
    )
    assert baseline_estimates == estimates_with_duplicates
    assert baseline_estimates["A"] == approx(200_000, rel=0.05)
