"""Pairwise fuel correlations, used to identify fuel substitution within each grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    stddev_pop,
    struct,
    try_divide,
    when,
)


def fuel_correlations(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson correlation of each fuel pair per grid, over the hours both report.

    The result is null if either series is constant over those hours. Each hour's fuel pairs are
    generated and partially aggregated within a task, so the pairs themselves are never shuffled.
    """
    fuel_struct = struct("fueltype", col("value").cast("double").alias("value"))
    hourly_df = readings.groupBy("respondent", "period").agg(
        collect_list(fuel_struct).alias("fuels")
    )
    pairs_df = hourly_df.withColumn("a", explode("fuels")).withColumn(
        "b", explode("fuels")
    )
    pair_cols = col("a.fueltype").alias("fuel_a"), col("b.fueltype").alias("fuel_b")
    covariance = covar_pop("a.value", "b.value")
    return (
        pairs_df.filter("a.fueltype < b.fueltype")
        .groupBy("respondent", *pair_cols)
        .agg(
            count("*").alias("hours"),
            try_divide(
                covariance, _stddev_or_null("a.value") * _stddev_or_null("b.value")
            ).alias("correlation"),
        )
        .filter(col("hours") >= min_hours)
    )


def _stddev_or_null(col_name: str) -> Column:
    """Return the standard deviation, or null for a constant series.

    Rounding error can otherwise give a constant series a small nonzero standard deviation.
    """
    return when(F.min(col_name) < F.max(col_name), stddev_pop(col_name))
