"""Filtering, previews and pagination for the stored table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, row_number

from gridcarbon.schemas import FIELDS, KEY_COLUMNS


def filter_by_region_and_hour(
    readings: DataFrame, respondent_name: str, hour: int
) -> DataFrame:
    """Filter readings by exact operator name and UTC hour of day, across all dates."""
    return readings.filter(
        (col("respondent_name") == respondent_name) & (F.hour("period") == hour)
    )


def filter_by_fuel_and_hours(
    readings: DataFrame, fuel_name: str, first_hour: int, last_hour: int
) -> DataFrame:
    """Filter readings by exact fuel name and an inclusive range of UTC hours."""
    in_range = F.hour("period").between(first_hour, last_hour)
    return readings.filter((col("type_name") == fuel_name) & in_range)


def preview_readings(readings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` readings in key order, with the total and remaining row counts."""
    total_count = readings.agg(count("*")).scalar()
    preview = (
        readings.orderBy(*KEY_COLUMNS)
        .limit(limit)
        .withColumn("match_count", total_count)
    )
    return preview.withColumn("remaining", greatest(col("match_count") - limit, lit(0)))


def paginate_newest_first(
    readings: DataFrame, offset: int = 0, page_length: int = 5000, num_pages: int = 1
) -> DataFrame:
    """Return consecutive pages of readings, newest first, after skipping `offset` rows.

    The sort order covers the full key, so no row is duplicated or skipped between pages. Each
    task keeps only its top rows, which avoids a global sort of the table.
    """
    sort_order = [desc("period"), "respondent", "fueltype"]
    page_rows = (
        readings.select(*FIELDS)
        .orderBy(*sort_order)
        .offset(offset)
        .limit(page_length * num_pages)
    )
    numbered = page_rows.withColumn(
        "place", row_number().over(Window.orderBy(*sort_order)) - 1
    )
    index_in_page = col("place") % page_length
    return numbered.select(
        (offset + col("place") - index_in_page).alias("page_offset"),
        (index_in_page + 1).alias("row_no"),
        *FIELDS,
    )
