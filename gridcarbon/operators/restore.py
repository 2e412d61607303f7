"""Deduplicate an export that enforces no constraints to one complete row per key."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gridcarbon.operators.joins import prepare_lookup, broadcast_if_small
from gridcarbon.schemas import FIELDS, KEY_COLUMNS, READING

# Among rows with the same key, keep the maximum by these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "created_at",
    "id",
    "value",
    "respondent_name",
    "type_name",
    "value_units",
)


def deduplicate_export(export: DataFrame) -> DataFrame:
    """Return the top-ranked complete row per key, with the candidate count in `source_rows`."""
    return (
        export.filter(_is_complete())
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("best"),
            count("*").alias("source_rows"),
        )
        .select(*KEY_COLUMNS, "best.*", "source_rows")
    )


def nullify_duplicate_ids(deduplicated: DataFrame) -> DataFrame:
    """Set ids shared by multiple rows to null, so that each of those rows is assigned a new id."""
    id_counts = (
        deduplicated.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(count("*").alias("claims"))
    )
    flagged = deduplicated.join(
        prepare_lookup(id_counts.filter("claims > 1")), "id", "left"
    )
    return flagged.withColumn("id", when(col("claims").isNull(), col("id"))).drop(
        "claims"
    )


def get_rejected_rows(export: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct rejected rows, with their `reason` and number of `copies`."""
    duplicate_keys = deduplicated.filter("source_rows > 1").select(
        *KEY_COLUMNS, struct(*PRECEDENCE_COLUMNS).alias("best")
    )
    is_best = struct(*PRECEDENCE_COLUMNS) == col("best")
    duplicates = export.filter(_is_complete()).join(
        broadcast_if_small(duplicate_keys), list(KEY_COLUMNS)
    )
    duplicates = duplicates.withColumn(
        "reason", when(is_best, "repeated").otherwise("superseded")
    )
    incomplete = export.filter(~_is_complete()).withColumn("reason", lit("incomplete"))
    rejected_count = count("*") - (col("reason") == "repeated").cast("int")
    return (
        incomplete.unionByName(duplicates.drop("best"))
        .groupBy(*READING.names, "reason")
        .agg(rejected_count.alias("copies"))
        .filter("copies > 0")
    )


def _is_complete() -> Column:
    return reduce(and_, (col(name).isNotNull() for name in FIELDS))
