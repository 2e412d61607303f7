"""Find runs of consecutive hours (gaps and islands) in time series of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, when

from gridcarbon.functions.columns import ColumnOrName, as_column
from gridcarbon.functions.time import hours
from gridcarbon.operators.timeline import BLOCK, along, block_of
from gridcarbon.tasks import spread


def find_hourly_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label: ColumnOrName,
    amount: ColumnOrName,
    min_hours: int = 1,
) -> DataFrame:
    """Find the maximal runs of consecutive hourly rows with the same label.

    Returns the keys, `label`, `run_start`, `run_end`, `hours` and the total `amount`. A row with
    a null label ends a run and belongs to none. Runs are computed per weekly block, and only the
    first and last run of each block are then merged across the series. Runs shorter than
    `min_hours` are dropped.
    """
    single_hour_runs = df.select(
        *keys,
        block_of(time_col).alias(BLOCK),
        as_column(label).alias("label"),
        col(time_col).alias("run_start"),
        col(time_col).alias("run_end"),
        lit(1).alias("hours"),
        as_column(amount).alias("amount"),
    )
    block_runs = _merge_adjacent_runs(
        spread(single_hour_runs, *keys, BLOCK), [*keys, BLOCK], origin="run_start"
    )

    block_window = along(keys, "run_start")
    is_interior = (
        lag("hours").over(block_window).isNotNull()
        & lead("hours").over(block_window).isNotNull()
    )
    # An interior run is complete and gets its own group. Boundary runs share one group per series.
    grouped = block_runs.withColumn("inner_start", when(is_interior, col("run_start")))
    is_qualifying = col("label").isNotNull() & (col("hours") >= min_hours)
    candidates = grouped.filter(isnull("inner_start") | is_qualifying)
    runs = _merge_adjacent_runs(candidates, [*keys, "inner_start"], origin=BLOCK)
    return runs.filter(is_qualifying).drop("inner_start")


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], origin: str
) -> DataFrame:
    """Merge contiguous runs that have the same label and different `origin` values."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    is_continuation = (
        (lag("label").over(window) == col("label"))
        & (lag("run_end").over(window) + hours(1) == col("run_start"))
        & (lag(origin).over(window) != col(origin))
    )
    flagged = runs.withColumn("starts", when(is_continuation, 0).otherwise(1))
    numbered = flagged.withColumn("run_no", F.sum("starts").over(window))
    merged = numbered.groupBy(*keys, "run_no", "label").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("hours").alias("hours"),
        F.sum("amount").alias("amount"),
    )
    return merged.drop("run_no")
