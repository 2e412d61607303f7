"""Day-ahead forecasts of each operator's hourly carbon intensity."""

from datetime import datetime

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, hour

from gridcarbon.functions.measures import TOTAL_COLUMNS, clip, intensity
from gridcarbon.functions.time import MICROS_PER_HOUR, epoch_micros, hours, utc_literal
from gridcarbon.operators.timeline import (
    IS_HOME,
    WEEK_HOURS,
    along,
    in_blocks,
    trailing_sum,
)
from gridcarbon.schemas import INTENSITY_COLUMN
from gridcarbon.scratch import materialize

HORIZON_HOURS = 24

# Hourly data is highly autocorrelated, so a fit on a few hundred examples is unreliable. The
# fitted weights are shrunk towards a prior, and count for half at this many examples. The prior
# applies a small correction towards the trailing intensity for the same hour of day.
_SHRINKAGE_EXAMPLES = 1000
_PRIOR_WEIGHTS = np.array([0.3, 0.0, 0.0])


def forecast_day_ahead(
    generating_hours: DataFrame, train_before: datetime, forecast_from: datetime
) -> DataFrame:
    """Forecast each hour from `forecast_from` on that has an observation 24 hours earlier.

    `baseline` is the persistence forecast, which repeats that observation. A single linear model
    for all grids corrects it using the observation's deviation from three trailing intensities:
    the same hour of day over the past week, the past day and the past week. `predicted` therefore
    uses no features from after the observation. `actual` is null until the target hour is observed.
    """
    features_df = materialize(_build_features(generating_hours))
    is_training = (col("period_utc") < utc_literal(train_before)) & col(
        "actual"
    ).isNotNull()
    weights = _fit_weights(features_df.filter(is_training))
    correction = sum(weight * col("distances")[i] for i, weight in enumerate(weights))
    return features_df.filter(col("period_utc") >= utc_literal(forecast_from)).select(
        "respondent",
        "period_utc",
        "actual",
        "baseline",
        (col("baseline") + correction).alias("predicted"),
    )


def _build_features(generating_hours: DataFrame) -> DataFrame:
    hourly_df = generating_hours.withColumns(
        {"at": epoch_micros("period_utc"), "clock_hour": hour("period_utc")}
    )
    blocks_df = in_blocks(
        hourly_df,
        "period_utc",
        back=WEEK_HOURS,
        ahead=HORIZON_HOURS,
        block_hours=4 * WEEK_HOURS,
    )
    series_window = along(["respondent"], "at")
    same_hour_window = along(["respondent", "clock_hour"], "at")
    horizon_micros = HORIZON_HOURS * MICROS_PER_HOUR
    trailing_df = blocks_df.withColumns(
        {
            "day_level": _trailing_intensity(series_window, 24),
            "week_level": _trailing_intensity(series_window, WEEK_HOURS),
            "actual": first(INTENSITY_COLUMN).over(
                series_window.rangeBetween(horizon_micros, horizon_micros)
            ),
        }
    ).withColumn("hour_level", _trailing_intensity(same_hour_window, WEEK_HOURS))

    def clipped_deviation(col_name: str) -> Column:
        # Near-zero net generation gives extreme intensities. Clip so they do not dominate the fit.
        return clip(col(col_name) - col(INTENSITY_COLUMN), F.abs("week_level"))

    return trailing_df.filter(IS_HOME).select(
        "respondent",
        (col("period_utc") + hours(HORIZON_HOURS)).alias("period_utc"),
        "actual",
        col(INTENSITY_COLUMN).alias("baseline"),
        array(*map(clipped_deviation, ("hour_level", "day_level", "week_level"))).alias(
            "distances"
        ),
        clipped_deviation("actual").alias("label"),
    )


def _trailing_intensity(window: WindowSpec, span_hours: int) -> Column:
    return intensity(
        *(trailing_sum(col_name, window, span_hours) for col_name in TOTAL_COLUMNS)
    )


def _fit_weights(features_df: DataFrame) -> list[float]:
    n_examples = features_df.count()
    if n_examples == 0:
        return _PRIOR_WEIGHTS.tolist()
    training_df = features_df.select(
        array_to_vector("distances").alias("features"), "label"
    )
    coefficients = (
        LinearRegression(fitIntercept=False, solver="normal")
        .fit(training_df)
        .coefficients
    )
    fit_weight = n_examples / (n_examples + _SHRINKAGE_EXAMPLES)
    return (
        fit_weight * coefficients.toArray() + (1 - fit_weight) * _PRIOR_WEIGHTS
    ).tolist()
