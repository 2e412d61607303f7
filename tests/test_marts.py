"""Tests for the emissions model and marts against hand-calculated expected values."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from gridcarbon import fuel_mix, hourly_intensity, stage, with_emissions
from gridcarbon.analytics.factors import strict_emissions, strict_totals
from gridcarbon.operators.browse import (
    filter_by_fuel_and_hours,
    paginate_newest_first,
    filter_by_region_and_hour,
)
from gridcarbon.operators.checks import run_checks
from gridcarbon.operators.emissions import MAX_INLINE_FACTORS
from gridcarbon.operators.marts import (
    daily_intensity,
    grid_hours,
    aggregate_hourly_by_fuel,
)
from gridcarbon.schemas import (
    EMISSION_FACTOR,
    FACTOR_COLUMN,
    INTENSITY_COLUMN,
    KEY_COLUMNS,
)
from gridcarbon.session import create_local_df
from tests.support import collect_as_dict, make_reading, create_readings_df, rows_of

REGION = {"respondent": "BA01", "respondent_name": "Region 01"}
READINGS = [
    make_reading(2, 6000),
    make_reading(2, 3000, "NUC", type_name="Nuclear"),
    make_reading(2, 1000, "WAT", type_name="Hydro"),
    make_reading(17, 1000),
    make_reading(17, 800, "SUN", type_name="Solar"),
    make_reading(17, 200, "GEO", type_name="Geothermal"),
    make_reading(2, 100, "COL", type_name="Coal", **REGION),
    make_reading(2, -100, "PS", type_name="Pumped storage", **REGION),
    make_reading(3, 50, "BAT", type_name="Battery storage", **REGION),
    make_reading(23, 100, "SUN", type_name="Solar", **REGION),
    make_reading(
        23,
        300,
        "WND",
        type_name="Wind",
        respondent="BA01",
        respondent_name="Region One",
    ),
]


@pytest.fixture(scope="module")
def readings(spark):
    return create_readings_df(spark, READINGS)


@pytest.fixture(scope="module")
def emissions(readings, factors):
    return with_emissions(stage(readings), factors)


def test_computes_co2_per_reading(emissions):
    expected = [
        2940000,
        36000,
        11000,
        490000,
        32800,
        30000,
        92000,
        -1100,
        0,
        4100,
        3300,
    ]
    assert collect_as_dict(emissions, "energy_data_id", "co2_grams") == dict(
        enumerate(expected, 1)
    )
    assert list(
        rows_of(emissions.filter("is_emissions_factor_imputed"), "energy_data_id")
    ) == [(6,)]


def test_hourly_intensity_is_a_ratio_of_totals(emissions):
    mart = hourly_intensity(emissions).drop("period_utc", "respondent")
    assert set(rows_of(mart)) == {
        ("New England", 2, 2987000, 10000, 0.2987),
        ("New England", 17, 552800, 2000, 0.2764),
        ("Region 01", 2, 90900, 0, None),
        ("Region 01", 3, 0, 50, 0.0),
        ("Region 01", 23, 4100, 100, 0.041),
        ("Region One", 23, 3300, 300, 0.011),
    }


def test_shares_combine_respondent_name_variants_and_are_not_clamped(emissions):
    mix = fuel_mix(emissions).filter("respondent = 'BA01'")
    generation_shares = {"COL": None, "PS": None, "BAT": 1, "SUN": 0.25, "WND": 0.75}
    co2_shares = {
        "COL": 1.012101,
        "PS": -0.012101,
        "BAT": None,
        "SUN": 0.554054,
        "WND": 0.445946,
    }
    assert collect_as_dict(mix, "fuel_type", "generation_share") == generation_shares
    assert collect_as_dict(mix, "fuel_type", "emissions_share") == approx(
        co2_shares, abs=1e-6
    )


def test_duplicate_readings_are_summed_before_computing_fuel_mix(emissions):
    columns = ("period_utc", "respondent", "fuel_type", "generation_share")
    mix_from_duplicates = fuel_mix(aggregate_hourly_by_fuel(emissions.union(emissions)))
    assert rows_of(mix_from_duplicates, *columns) == rows_of(
        fuel_mix(emissions), *columns
    )


def test_daily_intensity_is_weighted_by_generation(emissions):
    daily = collect_as_dict(
        daily_intensity(grid_hours(emissions)), "respondent", INTENSITY_COLUMN
    )
    assert daily["ISNE"] == approx(0.294983, abs=1e-6)


def test_variant_and_null_fuel_names_use_fallback_factor(spark, factors):
    rows = [
        make_reading(0, 1, type_name=name) for name in ("coal", "Coal ", None, "Other")
    ]
    result = with_emissions(stage(create_readings_df(spark, rows)), factors)
    imputed_flags = collect_as_dict(
        result, "fuel_type_name", "is_emissions_factor_imputed"
    )
    assert imputed_flags == {"coal": True, "Coal ": True, None: True, "Other": False}
    assert set(rows_of(result, FACTOR_COLUMN)) == {(Decimal("0.15"),)}


def test_factor_table_above_inline_limit_gives_same_result(
    spark, readings, factors, emissions
):
    unused_factors = [(f"Fuel {i}", Decimal(1)) for i in range(MAX_INLINE_FACTORS)]
    padded_factors = factors.union(
        create_local_df(spark, unused_factors, EMISSION_FACTOR)
    )
    assert rows_of(with_emissions(stage(readings), padded_factors)) == rows_of(
        emissions
    )
    assert with_emissions(
        stage(readings), padded_factors.filter("fuel_type_name != 'Other'")
    ).isEmpty()


def test_duplicate_factor_fails_uniqueness_checks(readings, factors):
    duplicated_factors = factors.union(factors.filter("fuel_type_name = 'Coal'"))
    emissions = with_emissions(stage(readings), duplicated_factors)
    report = run_checks({"factors": duplicated_factors, "with_emissions": emissions})
    assert set(
        rows_of(report.filter("status = 'fail'"), "model", "check_name", "row_count")
    ) == {
        ("factors", "unique", 12),
        ("with_emissions", "unique", 12),
    }


@pytest.mark.parametrize(("hour", "total"), [(2, 2987), (5, 0), (17, None)])
def test_strict_totals_are_never_partial(readings, factors, hour, total):
    totals = strict_totals(
        filter_by_region_and_hour(readings, "New England", hour), factors
    )
    assert totals.first().emissions_total == total


def test_strict_functions_report_unknown_fuel_in_error(readings, factors):
    night_readings = filter_by_region_and_hour(readings, "New England", 2)
    assert collect_as_dict(
        strict_emissions(night_readings, factors), "id", "emissions"
    ) == {1: 2940, 2: 36, 3: 11}
    assert (
        strict_totals(night_readings, factors, fail=True).first().emissions_total
        == 2987
    )
    for strict_fn in (strict_emissions, strict_totals):
        with pytest.raises(PySparkException, match="Geothermal"):
            strict_fn(readings, factors, fail=True).collect()


def test_hour_range_is_inclusive(readings):
    assert set(rows_of(filter_by_fuel_and_hours(readings, "Solar", 17, 23), "id")) == {
        (5,),
        (10,),
    }


def test_pagination_returns_each_row_exactly_once(readings):
    pages = [
        rows_of(paginate_newest_first(readings, offset, 4), *KEY_COLUMNS)
        for offset in (0, 4, 8, 12)
    ]
    assert [page.total() for page in pages] == [4, 4, 3, 0]
    assert pages[0] + pages[1] + pages[2] == rows_of(readings, *KEY_COLUMNS)
