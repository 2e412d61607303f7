"""Tests for the ML models: row coverage, held-out accuracy, and data leakage."""

from datetime import date, datetime, timedelta
from math import sin, tau
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64
from pytest import approx

from gridcarbon import stage, with_emissions
from gridcarbon.functions.time import utc_literal
from gridcarbon.learning.clean_hours import predict_clean_hours
from gridcarbon.learning.clusters import cluster_fuel_mixes
from gridcarbon.learning.forecast import forecast_day_ahead
from gridcarbon.learning.imputation import impute_missing_readings
from gridcarbon.learning.unusual_hours import score_hourly_anomalies
from gridcarbon.operators.marts import generating_hours
from gridcarbon.queries import learning
from gridcarbon.queries.inputs import InputTables
from gridcarbon.schemas import INTENSITY_COLUMN
from tests.support import at, collect_as_dict, make_reading, create_readings_df

HOURLY_KEY = ["respondent", "period_utc"]
READING_KEY = ["respondent", "fueltype", "period"]
FIRST_TEST_DAY = datetime(2024, 3, 12)
ONE_HOUR = timedelta(hours=1)


def to_indexed_pandas(df, index_columns):
    return df.toArrow().to_pandas().set_index(index_columns).sort_index()


def perturb_readings(readings, condition):
    """Return the readings with `value` perturbed in the rows that match `condition`."""
    perturbed_value = (col("value") * (F.abs(F.hash("id")) % 3 + 1) / 4).cast(
        "decimal(15,2)"
    )
    return readings.withColumn(
        "value", when(condition, perturbed_value).otherwise(col("value"))
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hours_with_two_futures(spark, medium_data):
    """Return the original hourly data and a copy perturbed from the first test day onward."""
    inputs = InputTables(spark, medium_data)
    perturbed = perturb_readings(
        inputs.readings(), col("period") >= utc_literal(FIRST_TEST_DAY)
    )
    perturbed_emissions = with_emissions(stage(perturbed), inputs.factors())
    return inputs.generating_hours(), generating_hours(perturbed_emissions)


def test_forecasts_cover_hours_with_a_24_hour_lag_value(spark, data_dir):
    observed = to_indexed_pandas(
        InputTables(spark, data_dir).generating_hours(), HOURLY_KEY
    )[INTENSITY_COLUMN].to_dict()
    expected = {
        (respondent, time): [actual, observed[respondent, time - 24 * ONE_HOUR]]
        for (respondent, time), actual in observed.items()
        if time >= FIRST_TEST_DAY and (respondent, time - 24 * ONE_HOUR) in observed
    }
    result = to_indexed_pandas(
        learning.intensity_forecast_day_ahead(spark, data_dir), HOURLY_KEY
    )
    assert list(result.index) == list(expected)
    assert result[["actual", "baseline"]].to_numpy().tolist() == list(expected.values())
    assert np.isfinite(result.predicted).all()


def test_forecasts_beat_previous_day_baseline(spark, medium_data):
    result = to_indexed_pandas(
        learning.intensity_forecast_day_ahead(spark, medium_data), HOURLY_KEY
    )
    errors = result[["predicted", "baseline"]].sub(result.actual, axis=0).abs().mean()
    assert len(result) >= 1000
    assert errors.predicted < errors.baseline


def test_forecasts_do_not_leak_target_day_data(hours_with_two_futures):
    is_first_day = col("period_utc").cast("date") == FIRST_TEST_DAY.date()
    day_before = FIRST_TEST_DAY - 24 * ONE_HOUR
    original, perturbed = (
        to_indexed_pandas(
            forecast_day_ahead(hours, day_before, FIRST_TEST_DAY).where(is_first_day),
            HOURLY_KEY,
        )
        for hours in hours_with_two_futures
    )
    assert not original.actual.equals(perturbed.actual)
    pd.testing.assert_series_equal(original.predicted, perturbed.predicted, rtol=1e-9)


def test_clean_hours_are_the_six_lowest_of_each_full_day(spark, data_dir):
    intensity = to_indexed_pandas(
        InputTables(spark, data_dir).generating_hours(), HOURLY_KEY
    )[INTENSITY_COLUMN].round(9)
    times = intensity.index.get_level_values("period_utc")
    by_day = intensity.groupby(["respondent", times.date])
    is_full_test_day = (by_day.transform("size") == 24) & (times >= FIRST_TEST_DAY)
    result = to_indexed_pandas(
        learning.clean_hour_classifier(spark, data_dir), HOURLY_KEY
    )
    assert (
        result.is_clean.to_dict()
        == (by_day.rank(method="first") <= 6)[is_full_test_day].to_dict()
    )
    assert result.probability.between(0, 1).all()


def test_clean_hour_classifier_meets_auc_threshold(spark, medium_data):
    result = to_indexed_pandas(
        learning.clean_hour_classifier(spark, medium_data), HOURLY_KEY
    )
    scores = result.probability.to_numpy()
    positive_scores = scores[result.is_clean]
    negative_scores = scores[~result.is_clean]
    assert len(result) >= 1000
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.85


def test_clean_hour_predictions_do_not_leak_target_day_data(hours_with_two_futures):
    is_first_day = col("period_utc").cast("date") == FIRST_TEST_DAY.date()
    original, perturbed = (
        to_indexed_pandas(
            predict_clean_hours(hours, date(2024, 3, 12)).where(is_first_day),
            HOURLY_KEY,
        )
        for hours in hours_with_two_futures
    )
    original, perturbed = original.align(perturbed, join="inner")
    assert not original.is_clean.equals(perturbed.is_clean)
    pd.testing.assert_series_equal(
        original.probability, perturbed.probability, rtol=1e-9
    )


def test_clusters_are_compact_and_assign_days_to_nearest_centroid(spark, data_dir):
    readings = (
        InputTables(spark, data_dir).readings().where("value > 0").toArrow().to_pandas()
    )
    by_fuel = readings.groupby(
        ["respondent", readings.period.dt.date, "fueltype"]
    ).value.sum()
    totals = by_fuel.astype(float).unstack(fill_value=0)
    mixes = totals.div(totals.sum(axis=1), axis=0).to_numpy()

    result = to_indexed_pandas(
        learning.fuel_mix_clusters(spark, data_dir), ["respondent", "day"]
    )
    assert result.leading_fuel.to_dict() == totals.idxmax(axis=1).to_dict()
    assert set(result.cluster) == set(range(6))
    centroids = np.array(
        [mixes[result.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.square(mixes[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    total_sum_of_squares = np.square(mixes - mixes.mean(axis=0)).sum()
    assert (
        np.square(mixes - centroids[result.cluster]).sum()
        <= 0.65 * total_sum_of_squares
    )


def test_equal_mixes_share_a_cluster_with_high_fuel_cardinality(spark):
    fuels = range(266)
    rows = [
        make_reading(0, mw, f"F{fuel}", respondent=f"R{mw}")
        for mw in (1, 2)
        for fuel in fuels
    ]
    rows.append(make_reading(0, 5, "F0", respondent="single"))
    clusters = collect_as_dict(
        cluster_fuel_mixes(create_readings_df(spark, rows)), "respondent", "cluster"
    )
    assert clusters["R1"] == clusters["R2"] != clusters["single"]


def test_fuel_features_do_not_collide_with_over_a_thousand_fuels(spark):
    # These six codes collide when hashed into 256 buckets.
    codes = spark.range(9999).select(concat(lit("M"), "id").alias("code"))
    leading_fuels = [
        code for (code,) in codes.where(pmod(xxhash64("code"), 256) == 0).take(6)
    ]
    rows = [
        make_reading(0, 100, leading_fuels[n % 6], respondent=f"R{n}")
        for n in range(300)
    ]
    rows += [make_reading(0, 1, f"F{n}", respondent=f"R{n % 300}") for n in range(1200)]
    clustered = cluster_fuel_mixes(create_readings_df(spark, rows))
    assignments = clustered.select("leading_fuel", "cluster").distinct().collect()
    assert sorted(cluster for _, cluster in assignments) == list(range(6))


def test_imputation_is_invariant_to_whole_day_shifts(spark):
    hours = [hour for hour in range(400) if hour % 5]
    rows = [
        make_reading(h + 24 * days, h**2, respondent=str(days))
        for days in (0, 3)
        for h in hours
    ]
    estimates = to_indexed_pandas(
        impute_missing_readings(create_readings_df(spark, rows)), READING_KEY
    ).estimate
    assert list(estimates["0"]) == approx(list(estimates["3"]), rel=1e-12)


def test_imputation_covers_short_gaps_and_held_out_readings(spark, data_dir):
    expected = {}
    readings = to_indexed_pandas(
        InputTables(spark, data_dir).readings(), READING_KEY
    ).reset_index()
    for series_key, rows in readings.groupby(["respondent", "fueltype"]):
        previous_period = last_observed = None
        for row in rows.itertuples():
            if previous_period and row.period - previous_period <= 25 * ONE_HOUR:
                next_periods = (
                    previous_period + step * ONE_HOUR for step in range(1, 25)
                )
                expected |= {
                    (*series_key, t): ("gap", None, None)
                    for t in next_periods
                    if t < row.period
                }
            if row.id % 20:
                last_observed = float(row.value)
            elif last_observed is not None:
                expected[*series_key, row.period] = (
                    "held_out",
                    float(row.value),
                    last_observed,
                )
            previous_period = row.period

    result = learning.missing_generation_estimates(spark, data_dir).collect()
    assert len(result) == len(expected)
    assert {row[:3]: row[3:6] for row in result} == expected
    assert np.isfinite([row.estimate for row in result]).all()


def test_imputation_beats_forward_fill_baseline(spark, medium_data):
    estimates = learning.missing_generation_estimates(spark, medium_data)
    result = to_indexed_pandas(estimates.where("kind = 'held_out'"), READING_KEY)
    errors = result[["estimate", "baseline"]].sub(result.actual, axis=0).abs().median()
    assert len(result) >= 1000
    assert errors.estimate <= 0.7 * errors.baseline


def test_imputation_does_not_leak_held_out_values(spark, small_data):
    readings = InputTables(spark, small_data).readings()
    is_held_out = col("id") % 20 == 0
    original, perturbed = (
        to_indexed_pandas(impute_missing_readings(df, is_held_out), READING_KEY)
        for df in (readings, perturb_readings(readings, is_held_out))
    )
    assert not original.actual.equals(perturbed.actual)
    assert list(original.estimate) == approx(list(perturbed.estimate), rel=1e-9)


def test_only_injected_anomalies_are_flagged(spark, factors):
    rng, values = Random(1), {}
    for hour in range(20 * 24):
        solar_mw = max(0, 400 * sin(tau * (hour - 6) / 24))
        mw_by_fuel = {
            "Solar": solar_mw,
            "Natural Gas": 600 - solar_mw,
            "Nuclear": 400,
            "Hydro": 20,
        }
        for fuel, mw in mw_by_fuel.items():
            values[hour, fuel] = round(mw * rng.uniform(0.9, 1.1), 2)
    values[50, "Hydro"] *= 40
    del values[100, "Nuclear"]
    for fuel in mw_by_fuel:
        values[150, fuel] *= 1000
        values[200, fuel] = 0

    rows = [
        make_reading(h, round(v, 2), fuel[:3], type_name=fuel)
        for (h, fuel), v in values.items()
    ]
    scores = score_hourly_anomalies(
        with_emissions(stage(create_readings_df(spark, rows)), factors)
    )
    anomalies = {row.period_utc: row for row in scores.where("is_unusual").collect()}
    assert set(anomalies) == {at(50), at(100), at(150), at(200)}
    assert (anomalies[at(50)].reason, anomalies[at(50)].suspect_fuel) == (
        "fuel_share",
        "Hyd",
    )
    assert anomalies[at(150)].reason == "output"


def test_every_hour_has_a_finite_anomaly_score(spark, data_dir):
    scores = to_indexed_pandas(
        learning.unusual_hour_scores(spark, data_dir), HOURLY_KEY
    )
    assert scores.index.equals(
        to_indexed_pandas(InputTables(spark, data_dir).grid_hours(), HOURLY_KEY).index
    )
    assert np.isfinite(scores.score).all()
    assert 0 < scores.is_unusual.mean() < 0.05
