"""Impute missing readings in short time-series gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, struct, when

from gridcarbon.functions.measures import clip, safe_divide
from gridcarbon.functions.time import epoch_micros, hourly_steps
from gridcarbon.operators.joins import join_lookup
from gridcarbon.operators.timeline import with_nearest, with_previous
from gridcarbon.schemas import SERIES_KEY
from gridcarbon.scratch import materialize

# Shrinks the weight of a fuel with few examples towards zero, i.e. towards linear interpolation.
_RIDGE_PENALTY = 0.01


def impute_missing_readings(
    readings: DataFrame, held_out: Column | None = None, max_distance_hours: int = 25
) -> DataFrame:
    """Impute each missing hour between nearby readings of a series (kind 'gap').

    Readings that match `held_out` are hidden from the model and also imputed (kind 'held_out').
    They are returned with their `actual` value and a forward-filled `baseline`.

    Each estimate is a linear interpolation between the nearest visible readings, plus a curvature
    correction derived from the second-nearest ones. The correction's weight is fitted per fuel on
    all its visible readings: it is high for smooth series such as solar, and negative for noise.
    """
    held_out = lit(False) if held_out is None else held_out
    features_df = materialize(
        _add_interpolation_features(
            _build_timeline(readings, held_out, max_distance_hours)
        )
    )
    curvature, residual = col("bend"), col("miss")
    weights = features_df.filter(residual.isNotNull()).groupBy("fueltype")
    weights = weights.agg(
        (
            F.sum(curvature * residual)
            / (F.sum(curvature * curvature) + _RIDGE_PENALTY)
        ).alias("weight")
    )

    correction = coalesce("weight", lit(0.0)) * curvature * col("size")
    to_impute_df = features_df.filter(
        (col("kind") == "gap") | col("baseline").isNotNull()
    )
    return join_lookup(to_impute_df, weights, ["fueltype"], "left").select(
        *SERIES_KEY,
        "period",
        "kind",
        "actual",
        "baseline",
        (col("line") + correction).alias("estimate"),
    )


def _build_timeline(
    readings: DataFrame, held_out: Column, max_distance_hours: int
) -> DataFrame:
    """Union the readings with the missing hours, adding a `point` struct to each visible reading."""
    kind = when(held_out, "held_out").otherwise("visible").alias("kind")
    observed_df = readings.select(
        *SERIES_KEY, "period", kind, col("value").cast("double")
    )
    lagged_df = with_previous(
        readings.select(*SERIES_KEY, "period"), SERIES_KEY, "period", max_distance_hours
    )
    gap_periods = explode(hourly_steps("previous.period", "period")).alias("period")
    missing_df = materialize(lagged_df.select(*SERIES_KEY, gap_periods)).withColumn(
        "kind", lit("gap")
    )
    all_hours_df = observed_df.unionByName(missing_df, allowMissingColumns=True)
    timeline_df = all_hours_df.withColumn("at", epoch_micros("period"))
    return timeline_df.withColumn(
        "point", when(col("kind") == "visible", struct("at", "value"))
    )


def _add_interpolation_features(timeline_df: DataFrame) -> DataFrame:
    """Compute each hour's linear interpolation (`line`), curvature (`bend`) and residual (`miss`).

    The residual is only set for visible readings. Curvature and residual are normalized by the
    local scale (`size`) and clipped, so that neither large grids nor spikes dominate the fit.
    """
    nearest_df = with_nearest(
        timeline_df, SERIES_KEY, "period", "point", before="left", after="right"
    )
    # Get the second-nearest points as the nearest points' outer neighbours, even across blocks.
    neighbours = when(col("point").isNotNull(), struct("left", "right"))
    nearest_df = materialize(nearest_df.withColumn("around", neighbours))
    second_nearest_df = with_nearest(
        nearest_df, SERIES_KEY, "period", "around", before="of_left", after="of_right"
    )
    linear_estimate = col("line")
    scale = col("size")
    one = lit(1.0)
    interpolated_df = second_nearest_df.withColumns(
        {
            "line": coalesce(
                _interpolate_linear("left", "right"),
                "left.value",
                "right.value",
                lit(0.0),
            ),
            "size": greatest(F.abs("left.value"), F.abs("right.value"), one),
        }
    )
    curvature = clip(
        (linear_estimate - _interpolate_linear("of_left.left", "of_right.right"))
        / scale,
        one,
    )
    is_held_out = col("kind") == "held_out"
    return interpolated_df.select(
        *SERIES_KEY,
        "period",
        "kind",
        when(is_held_out, col("value")).alias("actual"),
        when(is_held_out, col("left.value")).alias("baseline"),
        linear_estimate,
        scale,
        coalesce(curvature, lit(0.0)).alias("bend"),
        clip((col("point.value") - linear_estimate) / scale, one).alias("miss"),
    )


def _interpolate_linear(left_col: str, right_col: str) -> Column:
    start, end = col(left_col), col(right_col)
    fraction = safe_divide(col("at") - start["at"], end["at"] - start["at"])
    return start["value"] + (end["value"] - start["value"]) * fraction
