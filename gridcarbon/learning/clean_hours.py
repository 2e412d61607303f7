"""Predict each operator's lowest-carbon-intensity hours of the day."""

from datetime import date
from math import tau

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    exp,
    hour,
    lit,
    row_number,
    sin,
    unix_date,
    when,
)

from gridcarbon.functions.measures import round_for_comparison
from gridcarbon.functions.time import day_of
from gridcarbon.operators.timeline import BLOCK, IS_HOME, along, in_blocks
from gridcarbon.schemas import INTENSITY_COLUMN
from gridcarbon.scratch import materialize

_HISTORY_DAYS = 14
# Total L2 penalty. It is divided by the example count, so it only affects small training sets.
_REGULARIZATION = 10


def predict_clean_hours(
    generating_hours: DataFrame, predict_from: date, clean_hours: int = 6
) -> DataFrame:
    """Predict the probability of `is_clean` for each hour of complete days from `predict_from` on.

    Trains a logistic regression on the earlier complete days. The features are the time of day
    and how the same hour of day ranked in that grid over the previous two weeks, so no data
    leaks from the day being predicted.
    """
    features_df = materialize(_build_features(generating_hours, clean_hours))
    is_training = day_of("period_utc") < predict_from
    probability = _fit_probability_model(features_df.filter(is_training)).alias(
        "probability"
    )
    return features_df.filter(~is_training).select(
        "respondent", "period_utc", "is_clean", probability
    )


def _fit_probability_model(features_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the historical `clean_rate` if there is no training data.
    """
    n_examples = features_df.count()
    if n_examples == 0:
        return col("clean_rate")
    angle = hour("period_utc") * tau / 24
    fourier_terms = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    features = [col("usual_place"), col("clean_rate"), *fourier_terms]
    training_df = features_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_clean").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION / n_examples, maxIter=12).fit(
        training_df
    )
    terms = zip(model.coefficients.tolist(), features, strict=True)
    log_odds = sum(weight * feature for weight, feature in terms) + model.intercept
    return 1 / (1 + exp(-log_odds))


def _build_features(generating_hours: DataFrame, clean_hours: int) -> DataFrame:
    lookback_hours = 24 * _HISTORY_DAYS
    hourly_df = generating_hours.select(
        "respondent",
        "period_utc",
        round_for_comparison(INTENSITY_COLUMN).alias("level"),
        unix_date(day_of("period_utc")).alias("day_no"),
        hour("period_utc").alias("clock_hour"),
    )
    blocks_df = in_blocks(
        hourly_df, "period_utc", back=lookback_hours, block_hours=4 * lookback_hours
    )
    day_window = Window.partitionBy("respondent", BLOCK, "day_no")
    ranked_df = blocks_df.repartition("respondent", BLOCK).withColumns(
        {
            "rank": row_number().over(day_window.orderBy("level", "period_utc")),
            "day_hours": count("*").over(day_window),
        }
    )

    # A partial day still gives a useful ranking if at least half of its hours are present.
    percentile_rank = when(
        col("day_hours") >= 12, (col("rank") - 0.5) / col("day_hours")
    )
    history_window = along(["respondent", "clock_hour"], "day_no").rangeBetween(
        -_HISTORY_DAYS, -1
    )

    def smoothed_mean(value: Column, prior: float) -> Column:
        total = coalesce(F.sum(value).over(history_window), lit(0)) + prior
        return total / (count(value).over(history_window) + 1)

    clean_fraction = clean_hours / 24
    features_df = ranked_df.withColumns(
        {
            "is_clean": col("rank") <= clean_hours,
            "usual_place": smoothed_mean(percentile_rank, 0.5),
            "clean_rate": smoothed_mean(
                (percentile_rank < clean_fraction).cast("int"), clean_fraction
            ),
        }
    )
    return features_df.filter(col(IS_HOME) & (col("day_hours") == 24)).select(
        "respondent", "period_utc", "is_clean", "usual_place", "clean_rate"
    )
