"""Rankings of hours, time windows and grids by carbon intensity."""

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, row_number, struct, when

from gridcarbon.functions.measures import round_for_comparison, intensity
from gridcarbon.functions.time import day_of, hours
from gridcarbon.operators.order_statistics import value_positions
from gridcarbon.operators.timeline import BLOCK, IS_HOME, along, in_blocks
from gridcarbon.schemas import INTENSITY_COLUMN
from gridcarbon.scratch import materialize


def cleanest_hours(generating_hours: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the lowest-intensity hours per operator and UTC day, breaking ties by earliest hour."""
    rank_window = Window.partitionBy("respondent", "day").orderBy(
        round_for_comparison(INTENSITY_COLUMN), "period_utc"
    )
    ranked_df = generating_hours.withColumn("day", day_of("period_utc")).select(
        "respondent",
        "day",
        row_number().over(rank_window).alias("clean_rank"),
        "period_utc",
        INTENSITY_COLUMN,
        "total_generation_mw",
    )
    return ranked_df.filter(col("clean_rank") <= top_n)


def cleanest_window(generating_hours: DataFrame, window_hours: int = 4) -> DataFrame:
    """Find the contiguous window with the lowest mean intensity per operator and UTC start day.

    The mean is unweighted, which assumes a constant load. A window may extend past midnight.
    """
    series_window = along(["respondent"], "period_utc")
    start = col("period_utc")
    offsets = range(window_hours)
    is_contiguous = reduce(
        and_, (lead(start, n).over(series_window) == start + hours(n) for n in offsets)
    )
    mean_intensity = (
        reduce(add, (lead(INTENSITY_COLUMN, n).over(series_window) for n in offsets))
        / window_hours
    )
    candidates_df = (
        in_blocks(generating_hours, "period_utc", ahead=window_hours - 1)
        .withColumn("mean_intensity", when(is_contiguous, mean_intensity))
        .filter(col(IS_HOME) & col("mean_intensity").isNotNull())
    )
    sort_key = struct(
        round_for_comparison("mean_intensity"),
        start.alias("window_start"),
        "mean_intensity",
    )
    # Blocks contain whole days, so adding the block to the grouping keys reuses the window's shuffle.
    grouped_by_day = candidates_df.groupBy(
        "respondent", BLOCK, day_of(start).alias("day")
    )
    return grouped_by_day.agg(F.min(sort_key).alias("best")).select(
        "respondent", "day", "best.window_start", "best.mean_intensity"
    )


def daily_ranking(daily_intensity: DataFrame) -> DataFrame:
    """Rank generating operators by ascending daily intensity and add the system-wide intensity.

    Equal intensities share a rank. Ranking is distributed, so no single task sorts a whole day.
    """
    generating_df = daily_intensity.filter(col("total_generation_mw") > 0)
    daily_df = materialize(
        generating_df.withColumn("level", round_for_comparison(INTENSITY_COLUMN))
    )
    system_df = daily_df.groupBy("day").agg(
        intensity(F.sum("total_co2_grams"), F.sum("total_generation_mw")).alias(
            "system_intensity"
        )
    )
    ranked_df = daily_df.join(
        value_positions(daily_df, ["day"], "level"), ["day", "level"], "left"
    )
    return ranked_df.join(system_df, "day", "left").select(
        "day",
        "respondent",
        INTENSITY_COLUMN,
        (col("below") + 1).alias("clean_rank"),
        col("group_size").alias("ranked"),
        "system_intensity",
    )
