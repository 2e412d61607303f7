"""Tests for validating, building and publishing models, and refreshing materialized marts."""

import re

import pytest
from pyspark.sql.functions import col

from gridcarbon import fuel_mix, hourly_intensity, stage, with_emissions
from gridcarbon.operators.checks import DECLARED_CHECKS, run_checks
from gridcarbon.operators.marts import daily_intensity, grid_hours
from gridcarbon.operators.records import valid_records
from gridcarbon.schemas import FACTOR_COLUMN
from gridcarbon.sources import catalog
from tests.support import (
    create_feed_df,
    make_reading,
    create_readings_df,
    record,
    rows_of,
)

VALID_READINGS = [
    make_reading(0, 10),
    make_reading(0, 5, "X", type_name="Unlisted"),
    make_reading(24, 7, created_at=None),
]


def persist_source(warehouse, rows):
    return warehouse.keep("sources", create_readings_df(warehouse.spark, rows))


def compute_model_rows(readings_df, factors):
    emissions_df = with_emissions(stage(readings_df), factors)
    hourly_df = hourly_intensity(emissions_df)
    marts = (
        hourly_df,
        hourly_df,
        fuel_mix(emissions_df),
        daily_intensity(grid_hours(emissions_df)),
    )
    return list(map(rows_of, (stage(readings_df), emissions_df, *marts)))


def assert_marts_match_full_rebuild(warehouse, factors):
    tables = warehouse.marts.by_name().values()
    stored_rows = [rows_of(table.read().drop("period_date")) for table in tables]
    assert stored_rows == compute_model_rows(warehouse.readings.read(), factors)[2:]


def test_twenty_checks_are_declared():
    assert sum(map(len, DECLARED_CHECKS.values())) == 20


@pytest.fixture
def built(spark, warehouse, factors):
    warehouse.marts.refresh(
        warehouse.readings.import_rows(create_readings_df(spark, VALID_READINGS)),
        factors,
    )
    return warehouse


def test_mart_refresh_includes_missed_loads(spark, built, factors):
    for hour in (0, 48):
        built.readings.upsert(
            valid_records(create_feed_df(spark, [record(hour, "99")]))
        )
    built.marts.refresh(built.readings.snapshot(), factors)
    assert_marts_match_full_rebuild(built, factors)


def test_unchanged_readings_are_recomputed_only_when_factors_change(built, factors):
    initial_snapshot = built.marts.hourly.snapshot()
    built.marts.refresh(built.readings.snapshot(), factors)
    assert built.marts.hourly.snapshot() == initial_snapshot

    doubled_factors_df = factors.withColumn(FACTOR_COLUMN, col(FACTOR_COLUMN) * 2)
    built.marts.refresh(built.readings.snapshot(), doubled_factors_df)
    assert_marts_match_full_rebuild(built, doubled_factors_df)


def get_storage_state(warehouse):
    tables = [warehouse.readings, *warehouse.marts.by_name().values()]
    return [(table.snapshot().parts, table.unused_folders()) for table in tables]
