"""Tests for the operators that split large groups, checked against brute-force results."""

from itertools import pairwise
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id
from pytest import approx

from gridcarbon.operators import joins
from gridcarbon.operators.as_of import join_as_of, build_validity_intervals
from gridcarbon.operators.components import find_connected_components
from gridcarbon.operators.snapshots import snapshot_diff
from gridcarbon.schemas import DOUBLE, LONG, TEXT, UTC_TIME, build_schema
from gridcarbon.session import create_local_df
from tests.support import at, make_reading, create_readings_df, rows_of

POINTS_SCHEMA = build_schema(key=TEXT, time=UTC_TIME, known=LONG)
QUANTILES = {"least": 0, "quarter": 0.25, "median": 0.5, "greatest": 1}


def generate_irregular_series(seed):
    """Generate two time series with intervals from minutes to a year and mostly null values."""
    rng, points = Random(seed), []
    for key in "ab":
        hour = -500_000 if key == "a" else 0
        for i in range(150):
            hour += rng.choice([0.25, 1, 1, 5, 30, 200, 9000])
            points.append((key, at(hour), i if rng.random() < 0.3 else None))
    return points


def test_as_of_join_matches_latest_version_with_unbounded_lookback(spark):
    points = [*generate_irregular_series(3), (None, at(0), None), ("c", at(0), None)]
    versions = [point for point in points if point[2] is not None]

    def get_version_as_of(key, time):
        return max(
            (v for k, valid_from, v in versions if k == key and valid_from <= time),
            default=None,
        )

    versions_df = create_local_df(spark, versions, POINTS_SCHEMA)
    intervals = build_validity_intervals(versions_df, "key", col("time"), col("known"))
    joined = join_as_of(
        create_local_df(spark, points, POINTS_SCHEMA), intervals, "key", "time", "found"
    )
    expected = {(key, time, get_version_as_of(key, time)): 1 for key, time, _ in points}
    assert rows_of(joined, "key", "time", "found") == expected


@pytest.fixture(scope="module")
def groups():
    rng = Random(4)
    return {
        "single": [3.5],
        "equal": [0.0] * 50,
        "one band": [1000 + rng.random() for _ in range(300)],
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 12) for _ in range(501)
        ],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in [*group_values, None]
    ]
    return create_local_df(spark, rows, build_schema(key=TEXT, value=DOUBLE))


@pytest.mark.parametrize("hot_key_rows", [10, joins.HOT_KEY_ROWS])
def test_connected_components_handle_long_chains_stars_and_cycles(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    chain = Random(5).sample(range(200), 200)
    star = [(1050, leaf) for leaf in range(1000, 1100)]
    cycle = [(2001, 2000), (2001, 2002), (2002, 2000), (2002, 2000)]
    edges = create_local_df(
        spark, [*pairwise(chain), *star, *cycle], build_schema(a=LONG, b=LONG)
    )
    nodes = [*range(1, 200), *range(1001, 1100), 2001, 2002]
    assert rows_of(find_connected_components(edges)) == {
        (node, node // 1000 * 1000): 1 for node in nodes
    }


def test_snapshot_diff_preserves_large_duplicate_counts(spark):
    single_row = create_readings_df(spark, [make_reading(0, None)])
    duplicates = single_row.withColumn("copy", explode(sequence(lit(0), lit(25_000))))
    assert rows_of(snapshot_diff(duplicates, single_row), "side") == {
        ("before",): 25_000
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    session = spark.newSession()
    for setting in ("autoBroadcastJoinThreshold=-1", "adaptive.enabled=false"):
        session.conf.set(*f"spark.sql.{setting}".split("="))
    skewed = session.range(3000).selectExpr(
        "id", "if(id < 2000, 0, nullif(id % 40, 7)) AS key"
    )
    lookup = session.range(31).selectExpr("id % 30 AS key", "id AS found")
    joined = joins.salted_join(skewed, lookup, ["key"], how)
    assert rows_of(joined) == rows_of(skewed.join(lookup, "key", how))
    assert joined.filter("key = 0").select(spark_partition_id()).distinct().count() > 4
