"""Resolve operator code aliases so that history is preserved across code and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from gridcarbon.operators.components import find_connected_components
from gridcarbon.scratch import materialize


def find_alias_groups(readings: DataFrame) -> DataFrame:
    """Group codes that are transitively linked by shared names, keyed by the minimum code."""
    code_names = materialize(readings.groupBy("respondent", "respondent_name").count())
    # Linking each code to the minimum code for its name needs one edge per code, not one per pair.
    min_codes = code_names.groupBy("respondent_name").agg(
        F.min("respondent").alias("hub")
    )
    roots = find_connected_components(
        code_names.join(min_codes, "respondent_name").select("respondent", "hub")
    )

    grouped = code_names.join(
        roots, col("respondent") == col("node"), "left"
    ).withColumn("group_code", coalesce("root", "respondent"))
    group_stats = grouped.groupBy("group_code").agg(
        count_distinct("respondent").alias("group_codes"),
        count_distinct("respondent_name").alias("group_names"),
        F.sum("count").alias("group_readings"),
    )
    codes = grouped.select("respondent", "group_code").distinct()
    return codes.join(group_stats, "group_code").select(
        "respondent", *group_stats.columns
    )
