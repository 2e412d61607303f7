"""Tests for performance-critical physical plans and the use of shared scratch storage."""

import re
from types import SimpleNamespace

import pytest

from gridcarbon.monitoring.plausibility import compute_sigma_clipped_bounds
from gridcarbon.operators.joins import broadcast_if_small
from gridcarbon.queries import browsing, charging, factors, marts, monitoring, reports
from gridcarbon.schemas import INTENSITY_COLUMN
from gridcarbon.scratch import SCRATCH_ROOT_SETTING, materialize, create_scratch_folder
from gridcarbon.session import direct_listing
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (marts.generation_with_emissions, 0),
        (marts.hourly_intensity, 1),
        (marts.fuel_mix, 1),
    ],
)
def test_models_use_no_join_and_at_most_one_shuffle(spark, small_data, query, shuffles):
    plan = get_physical_plan(query(spark, small_data))
    assert plan.count("Exchange") == shuffles
    assert "Join" not in plan


def test_hourly_mart_uses_column_pruning_and_partial_aggregation(spark, small_data):
    plan = get_physical_plan(marts.hourly_intensity(spark, small_data))
    assert "partial_sum" in plan
    assert not re.search("created_at|value_units", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.respondent_scope, "In(respondent"),
        (browsing.solar_hours_preview, "EqualTo(type_name,Solar)"),
        (factors.region_hour_emissions_total, "EqualTo(respondent_name,New England)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, capsys, query, pushed):
    query(spark, small_data).explain("formatted")
    assert pushed in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        browsing.ordered_snapshot,
        charging.charging_footprint,
        charging.intensity_at_plug_in,
        factors.factor_edition_comparison,
        factors.factor_restatement,
        monitoring.late_arrival_profile,
        reports.daily_respondent_ranking,
        reports.fuel_pair_correlation,
        reports.rolling_intensity,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_data, query
):
    plan = get_physical_plan(query(spark, small_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


def test_sigma_clipping_stops_early_on_convergence(spark):
    hours = spark.range(50).selectExpr(
        "'A' AS respondent", f"if(id = 0, 9d, 1d) AS {INTENSITY_COLUMN}"
    )
    assert get_physical_plan(compute_sigma_clipped_bounds(hours)).count("FileScan") == 2


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined = session.range(99).join(
            broadcast_if_small(session.range(row_count), limit=10), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


def test_materialize_writes_to_shared_scratch_folder(spark):
    scratch_root = spark.conf.get(SCRATCH_ROOT_SETTING, "gridcarbon-")
    (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert scratch_root in file


def test_cluster_requires_configured_scratch_root():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SCRATCH_ROOT_SETTING):
        create_scratch_folder(cluster_session, "rows")


def test_direct_listing_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with direct_listing(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
