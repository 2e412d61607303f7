"""Completeness checks for stored readings: gaps, daily coverage, freshness and late arrivals."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    unix_date,
)

from gridcarbon.functions.measures import safe_divide
from gridcarbon.functions.time import (
    day_of,
    epoch_hours,
    hours,
    hours_between,
    utc_literal,
    whole_hours_between,
)
from gridcarbon.operators.order_statistics import exact_quantiles
from gridcarbon.operators.timeline import BLOCK, along, block_of
from gridcarbon.schemas import SERIES_KEY


def series_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between the readings of each operator and fuel.

    Gaps within a week are found from consecutive readings, and gaps between weeks from each week's
    first and last reading.
    """
    bucketed = readings.select(*SERIES_KEY, "period", block_of("period").alias(BLOCK))
    within_weeks = bucketed.select(
        *SERIES_KEY, lag("period").over(along(SERIES_KEY, "period")), "period"
    )
    week_bounds = bucketed.groupBy(*SERIES_KEY, BLOCK).agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(BLOCK)
    between_weeks = week_bounds.select(
        *SERIES_KEY, lag("last").over(series_window), "first"
    )

    period_pairs = within_weeks.union(between_weeks).toDF(
        "respondent", "fuel_type", "earlier", "later"
    )
    return period_pairs.select(
        "respondent",
        "fuel_type",
        (col("earlier") + hours(1)).alias("gap_start"),
        (col("later") - hours(1)).alias("gap_end"),
        (whole_hours_between("earlier", "later") - 1).alias("hours"),
    ).filter(col("hours") > 0)


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Compare actual and expected reading counts per operator and day, including empty days.

    A fuel is expected in every hour from its first reading for that operator through its last.
    """
    first = col("first")
    last = col("last")
    day = col("day")
    exploded_days = explode(sequence(day_of(first), day_of(last))).alias("day")
    series_bounds = readings.groupBy(*SERIES_KEY).agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    operator_bounds = series_bounds.groupBy("respondent").agg(
        F.min(first).alias("first"), F.max(last).alias("last")
    )
    date_spine = operator_bounds.select("respondent", exploded_days)

    day_start = unix_date(day).cast("long") * 24
    expected_hours = (
        least(epoch_hours(last), day_start + 23)
        - greatest(epoch_hours(first), day_start)
        + 1
    )
    expected = series_bounds.select("*", exploded_days).select(
        "respondent", day, expected_hours.alias("expected")
    )

    reported = readings.groupBy(
        "respondent", day_of("period").alias("day"), "period"
    ).agg(count("*").alias("readings"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union_by_name, (date_spine, expected, reported))
    daily_totals = combined.groupBy("respondent", day).agg(
        _sum_or_zero("readings"),
        count("period").alias("hours_reported"),
        _sum_or_zero("expected"),
    )
    return daily_totals.withColumn("coverage", safe_divide("readings", "expected"))


def measure_freshness(
    readings: DataFrame, now: datetime, max_age_hours: float = 24
) -> DataFrame:
    """Return the age of each operator's latest insert, plus a table-wide row (null respondent)."""
    per_operator = readings.groupBy("respondent").agg(
        F.max("period").alias("newest_period"),
        F.max("created_at").alias("newest_loaded_at"),
    )
    overall = per_operator.agg(
        lit(None), F.max("newest_period"), F.max("newest_loaded_at")
    )
    age = hours_between("newest_loaded_at", utc_literal(now))
    return per_operator.union(overall).withColumns(
        {"age_hours": age, "is_stale": coalesce(age > max_age_hours, lit(True))}
    )


def arrival_delays(readings: DataFrame, late_after_hours: float = 24) -> DataFrame:
    """Summarize each operator's ingestion lag, in hours from reading period to first insert."""
    delays = readings.select(
        "respondent", hours_between("period", "created_at").alias("delay")
    )
    counts = delays.groupBy("respondent").agg(
        count("*").alias("readings"),
        count_if(col("delay").isNull()).alias("undated"),
        count_if(col("delay") > late_after_hours).alias("late"),
    )
    probabilities = {"median_hours": 0.5, "p95_hours": 0.95, "max_hours": 1}
    quantiles = exact_quantiles(
        delays, ["respondent"], "delay", probabilities, interpolate=True
    )
    return counts.join(quantiles.drop("group_size"), "respondent", "left")


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0)).alias(col_name)
