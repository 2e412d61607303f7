"""Queries that browse, export and diff the readings table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.operators import browse, snapshots
from gridcarbon.operators.pulls import WINDOW_DAYS, recent_readings
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables
from gridcarbon.scratch import create_scratch_folder
from gridcarbon.sources.ordered_export import read_ordered, write_ordered


def solar_hours_preview(
    spark: SparkSession,
    data_dir: str,
    fuel: str = "Solar",
    first_hour: int = 17,
    last_hour: int = 23,
    rows: int = 20,
) -> DataFrame:
    """Return the first readings for a fuel in a range of UTC hours, with the total match count."""
    matches = browse.filter_by_fuel_and_hours(
        InputTables(spark, data_dir).readings(), fuel, first_hour, last_hour
    )
    return cast_decimals_to_double(browse.preview_readings(matches, rows))


SOLAR_HOURS_PREVIEW_SQL = f"""
SELECT id, {sql.OUTPUT_FIELDS}, created_at, count(*) OVER () AS match_count,
       greatest(count(*) OVER () - 20, 0) AS remaining
FROM generation_raw WHERE hour(period) >= 17 AND type_name = 'Solar'
ORDER BY {sql.KEY} LIMIT 20
"""


def rolling_window_filter(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 3, 15, 12, 30),
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the readings in the lookback window of a pull at `now`, which may still be revised."""
    return cast_decimals_to_double(
        recent_readings(InputTables(spark, data_dir).readings(), now, days)
    )


ROLLING_WINDOW_FILTER_SQL = f"""
SELECT id, {sql.OUTPUT_FIELDS}, created_at FROM generation_raw
WHERE period BETWEEN TIMESTAMP '2024-01-15 12:00' AND TIMESTAMP '2024-03-15 12:00'
"""


def newest_first_page(
    spark: SparkSession,
    data_dir: str,
    offset: int = 0,
    page_size: int = 5000,
    num_pages: int = 2,
) -> DataFrame:
    """Return pages of stored readings, newest first."""
    readings = InputTables(spark, data_dir).readings()
    return cast_decimals_to_double(
        browse.paginate_newest_first(readings, offset, page_size, num_pages)
    )


NEWEST_FIRST_PAGE_SQL = f"""
SELECT (place // 5000 * 5000)::INTEGER AS page_offset, (place % 5000 + 1)::INTEGER AS row_no,
       {sql.OUTPUT_FIELDS}
FROM (SELECT *, row_number() OVER (ORDER BY period DESC, respondent, fueltype) - 1 AS place
      FROM generation_raw)
WHERE place < 10000
"""


def ordered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full readings table in key order and read it back with row numbers."""
    path = (create_scratch_folder(spark, "snapshot") / "readings").uri
    write_ordered(InputTables(spark, data_dir).readings(), path)
    return cast_decimals_to_double(read_ordered(spark, path))


ORDERED_SNAPSHOT_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.KEY}) AS row_no, {sql.OUTPUT_FIELDS} FROM generation_raw
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the export ('before') and readings table ('after')."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        snapshots.snapshot_diff(inputs.export(), inputs.readings())
    )


SNAPSHOT_DIFF_SQL = f"""
WITH older AS (SELECT {sql.OUTPUT_FIELDS} FROM generation_export),
    newer AS (SELECT {sql.OUTPUT_FIELDS} FROM generation_raw)
SELECT 'before' AS side, * FROM (FROM older EXCEPT ALL FROM newer)
UNION ALL SELECT 'after', * FROM (FROM newer EXCEPT ALL FROM older)
"""
