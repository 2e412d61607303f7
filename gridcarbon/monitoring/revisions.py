"""Revision tracking for readings across pulls, since the upsert does not retain history.

`records` refers to valid, typed feed records. They are first deduplicated to one value per reading
and pull, so a window partition has one row per pull of a reading, even after duplicate deliveries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from gridcarbon.schemas import KEY_COLUMNS
from gridcarbon.tasks import spread


def revision_history(records: DataFrame) -> DataFrame:
    """Return every version of each reading, with its validity interval and number of pulls."""
    pull_window = Window.partitionBy(*KEY_COLUMNS).orderBy("pulled_at")
    full_window = pull_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pulls = _deduplicate_per_pull(spread(records, *KEY_COLUMNS)).withColumns(
        {
            "pull_no": row_number().over(pull_window),
            "pull_count": count("*").over(full_window),
            "is_change": ~col("value").eqNullSafe(lag("value").over(pull_window)),
        }
    )
    next_change_pull_no = coalesce(
        lead("pull_no").over(pull_window), col("pull_count") + 1
    )
    return pulls.filter("is_change").select(
        *KEY_COLUMNS,
        row_number().over(pull_window).alias("version_no"),
        "value",
        col("pulled_at").alias("valid_from"),
        lead("pulled_at").over(pull_window).alias("valid_to"),
        (next_change_pull_no - col("pull_no")).alias("pulls"),
    )


def pull_change_counts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count new, revised and unchanged readings per pull and operator.

    Each reading is compared with its previous pull or, if there is none, with `stored`, the table
    snapshot from before all these pulls.
    """
    # Stored values have a null `pulled_at`, so they sort first and a single window replaces a join.
    baseline = stored.select(*KEY_COLUMNS, "value")
    pulls = _deduplicate_per_pull(spread(records, *KEY_COLUMNS))
    combined = spread(
        pulls.unionByName(baseline, allowMissingColumns=True), *KEY_COLUMNS
    )
    pull_window = Window.partitionBy(*KEY_COLUMNS).orderBy(asc_nulls_first("pulled_at"))
    compared = combined.withColumn(
        "is_revised", col("value") != lag("value").over(pull_window)
    )
    is_revised = col("is_revised")
    return (
        compared.filter(col("pulled_at").isNotNull())
        .groupBy("pulled_at", "respondent")
        .agg(
            count_if(is_revised.isNull()).alias("new_keys"),
            count_if(is_revised).alias("revised_keys"),
            count_if(~is_revised).alias("same_keys"),
            F.min(when(is_revised, col("period"))).alias("oldest_revised"),
        )
    )


def _deduplicate_per_pull(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY_COLUMNS, "pulled_at").agg(
        max_by("value", "record_id").alias("value")
    )
