"""Last-write-wins upsert of typed records into stored readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from gridcarbon.schemas import KEY_COLUMNS, REVISABLE_COLUMNS


def get_latest_per_key(
    records: DataFrame,
    tie_break_cols: Sequence[str] = (),
    key_cols: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Return the latest record per key by (pulled_at, record_id), with the key's first pull time.

    Uses an aggregate rather than a window, so a hot key with millions of rows is never buffered.
    `key_cols` may include extra columns derived from a reading's key, such as its slice.
    """
    latest = F.max(
        struct("pulled_at", "record_id", *tie_break_cols, *REVISABLE_COLUMNS)
    )
    return (
        records.groupBy(*key_cols)
        .agg(latest.alias("latest"), F.min("pulled_at").alias("first_pulled_at"))
        .select(*key_cols, "latest.*", "first_pulled_at")
    )


def compare(
    stored: DataFrame, latest: DataFrame, key_cols: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the merged row for each key on either side, and how it differs from the stored row.

    A stored row tracks the record that last wrote it, so replaying an older pull never reverts a
    revision. Existing keys keep `id` and `created_at`; new keys have a null `id`. `action` is
    'insert', 'update' or 'same', and `is_news` is also true if only the pull metadata changes.
    A stored row with no match in `latest` is returned unchanged, with a null `action`.
    """
    incoming_version = struct(
        col("new.pulled_at").alias("at"), col("new.record_id").alias("no")
    )
    stored_version = struct(
        col("last_pulled_at").alias("at"), col("last_record_id").alias("no")
    )
    is_newer = incoming_version > stored_version
    is_insert = col("id").isNull()

    def resolve_column(incoming_name: str, stored_name: str) -> Column:
        resolved = when(is_newer, col(f"new.{incoming_name}")).otherwise(
            col(f"old.{stored_name}")
        )
        return resolved.alias(stored_name)

    old, new = (
        struct(*(f"{side}.{name}" for name in REVISABLE_COLUMNS))
        for side in ("old", "new")
    )
    action = (
        when(is_insert, "insert")
        .when(is_newer & (old != new), "update")
        .otherwise("same")
    )
    first_pulled_at = least("old.first_pulled_at", "new.first_pulled_at")
    incoming = latest.withColumn("is_brought", lit(True))
    joined = incoming.alias("new").join(
        stored.alias("old"), list(key_cols), "full_outer"
    )
    return joined.select(
        "id",
        *KEY_COLUMNS,
        *(resolve_column(name, name) for name in REVISABLE_COLUMNS),
        when(is_insert, first_pulled_at)
        .otherwise(col("created_at"))
        .alias("created_at"),
        first_pulled_at.alias("first_pulled_at"),
        resolve_column("pulled_at", "last_pulled_at"),
        resolve_column("record_id", "last_record_id"),
        when(col("is_brought"), action).alias("action"),
        col("old.value").alias("old_value"),
        (is_newer | ~first_pulled_at.eqNullSafe(col("old.first_pulled_at"))).alias(
            "is_news"
        ),
    )


def describe_changes(compared: DataFrame) -> DataFrame:
    """Build a load's per-key change log from the output of `compare`."""
    return compared.select(
        *KEY_COLUMNS,
        "action",
        col("id").alias("stored_id"),
        "old_value",
        col("value").alias("new_value"),
        col("last_record_id").alias("record_id"),
    )


def summarize_loads(imported: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize each date: row count, total generation, and load activity since the import."""
    daily_stats = stored.groupBy("period_date").agg(
        count("*").alias("row_count"),
        F.sum("value").alias("total_generation_mw"),
        (count("last_pulled_at") > 0).alias("touched"),
    )
    inserted_rows = (col("row_count") - coalesce("count", lit(0))).alias(
        "inserted_rows"
    )
    joined = daily_stats.join(
        imported.groupBy("period_date").count(), "period_date", "left"
    )
    return joined.select(
        "period_date", "row_count", "total_generation_mw", inserted_rows, "touched"
    )
