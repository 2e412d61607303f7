"""Marginal intensity: the additional CO2 emitted per additional kWh that a grid generates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    first,
    regr_r2,
    regr_slope,
    struct,
    when,
    xxhash64,
)

from gridcarbon.functions.measures import KWH_PER_MWH
from gridcarbon.functions.time import MICROS_PER_HOUR, epoch_micros
from gridcarbon.operators.timeline import IS_HOME, along, in_blocks


def fit_marginal_intensity(emissions: DataFrame, min_steps: int = 24) -> DataFrame:
    """Regress each operator's hour-to-hour change in CO2 on its change in generation.

    Only consecutive hours that report the same set of fuels are used, since a fuel missing from
    the data is not a real drop in output. The slope is null if the change in generation is constant.
    """
    hour_summary = struct(
        (F.sum("generation_mw") * KWH_PER_MWH).alias("kwh"),
        F.sum("co2_grams").alias("co2"),
        # Each fuel appears once per hour, so the XOR of the 64-bit hashes fingerprints the fuel set.
        bit_xor(xxhash64("fuel_type")).alias("fuels"),
    )
    hourly_df = emissions.groupBy("respondent", "period_utc").agg(
        hour_summary.alias("hour")
    )
    series_window = along(["respondent"], epoch_micros("period_utc"))
    previous_hour = first("hour").over(
        series_window.rangeBetween(-MICROS_PER_HOUR, -MICROS_PER_HOUR)
    )
    deltas_df = (
        in_blocks(hourly_df, "period_utc", back=1)
        .withColumn("before", previous_hour)
        .filter(col(IS_HOME) & (col("hour.fuels") == col("before.fuels")))
        .selectExpr(
            "respondent", "hour.kwh - before.kwh AS x", "hour.co2 - before.co2 AS y"
        )
    )
    regression_df = deltas_df.groupBy("respondent").agg(
        count("*").alias("steps"),
        when(_has_variance("x"), regr_slope("y", "x")).alias("marginal_intensity"),
        when(_has_variance("x") & _has_variance("y"), regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )
    return regression_df.filter(col("steps") >= min_steps)


def _has_variance(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)
