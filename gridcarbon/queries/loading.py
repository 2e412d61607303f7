"""Queries that load, refresh, audit and restore the readings table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.operators.marts import diff_hourly_mart
from gridcarbon.operators.pulls import WINDOW_DAYS, pull_metrics
from gridcarbon.operators.records import deduplicate_valid_records, valid_records
from gridcarbon.operators.upsert import summarize_loads
from gridcarbon.plans.audit import audit_idempotency, stop_while_writing
from gridcarbon.plans.ingest import ingest_pulls, merge_records, sync_pages
from gridcarbon.plans.recovery import replay_archive, restore_export
from gridcarbon.plans.refresh import refresh
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.queries import shared_sql as sql
from gridcarbon.queries.inputs import InputTables
from gridcarbon.schemas import FIELDS, READING


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Ingest the feed's pulls, validate every layer and return the published hourly mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.working_copy()
    refresh(warehouse, inputs.feed(), inputs.factors(), window_days)
    return cast_decimals_to_double(warehouse.marts.hourly.read().drop("period_date"))


REFRESH_END_TO_END_SQL = (
    f"WITH {sql.LOADED_PULLS_CTE}, {sql.rated('merged')} {sql.build_hourly_mart_sql()}"
)


def ingest_rolling_window(
    spark: SparkSession, data_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Ingest the rolling window of each fully valid pull and return the readings table."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.working_copy()
    ingest_pulls(warehouse, inputs.feed(), window_days)
    return _read_stored_readings(warehouse)


READINGS_AFTER_PULLS_WITHOUT_IDS_SQL = f"""
WITH {sql.LOADED_PULLS_CTE},
    firsts AS (SELECT {sql.KEY}, min(pulled_at) AS first_pulled_at FROM loaded GROUP BY ALL),
    stored AS (SELECT {sql.KEY}, id, created_at FROM generation_raw)
SELECT {sql.OUTPUT_FIELDS}, if(id IS NULL, first_pulled_at, created_at) AS created_at
FROM merged LEFT JOIN firsts USING ({sql.KEY}) LEFT JOIN stored USING ({sql.KEY})
"""


def sync_from_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new readings table from the recorded API fetches that are complete and fully valid."""
    warehouse = Warehouse.temporary(spark)
    sync_pages(warehouse, InputTables(spark, data_dir).pages())
    return _read_stored_readings(warehouse)


READINGS_FROM_PAGES_WITHOUT_IDS_SQL = f"""
WITH RECURSIVE {sql.FETCHED_RECORDS_CTE}, {sql.judged("fetched")}
SELECT {sql.OUTPUT_FIELDS}, min(fetched_at) OVER (PARTITION BY {sql.KEY}) AS created_at
FROM valid WHERE fetch_id NOT IN (SELECT fetch_id FROM judged WHERE NOT is_valid)
QUALIFY row_number() OVER (
    PARTITION BY {sql.KEY} ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
"""


def keyed_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid feed records and report each key as inserted, updated or unchanged."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(merge_records(inputs.working_copy(), inputs.feed()))


KEYED_UPSERT_CHANGES_SQL = f"""
WITH {sql.judged()}, {sql.merged("valid")}
SELECT {sql.KEY},
       CASE WHEN o.id IS NULL THEN 'insert'
            WHEN (o.respondent_name, o.type_name, o.value, o.value_units)
               = (n.respondent_name, n.type_name, n.value, n.value_units) THEN 'same'
            ELSE 'update' END AS action,
       o.id AS stored_id, o.value::DOUBLE AS old_value, n.value::DOUBLE AS new_value, record_id
FROM latest n LEFT JOIN generation_raw o USING ({sql.KEY})
"""


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, refresh the marts and return the hourly mart rows that changed."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.working_copy()
    factors = inputs.factors()
    warehouse.marts.refresh(warehouse.readings.snapshot(), factors)
    before = warehouse.marts.hourly.snapshot()

    warehouse.marts.refresh(
        warehouse.readings.upsert(valid_records(inputs.feed())), factors
    )
    after = warehouse.marts.hourly.snapshot()
    changed_partitions = after.cells_changed_from(before.editions)
    return cast_decimals_to_double(
        diff_hourly_mart(
            before.read(changed_partitions), after.read(changed_partitions)
        )
    )


INCREMENTAL_MART_REFRESH_SQL = f"""
WITH {sql.judged()}, {sql.merged("valid")}, {sql.rated()}, {sql.rated("merged", "rated_after")}
SELECT period_utc, respondent, respondent_name,
       CASE WHEN o.period_hour IS NULL THEN 'added' WHEN n.period_hour IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.total_generation_mw AS old_generation_mw, n.total_generation_mw AS new_generation_mw,
       o.carbon_intensity_g_per_kwh AS old_intensity, n.carbon_intensity_g_per_kwh AS new_intensity
FROM ({sql.build_hourly_mart_sql()}) o
    FULL JOIN ({sql.build_hourly_mart_sql("rated_after")}) n USING (period_utc, respondent, respondent_name)
WHERE o.total_generation_mw IS DISTINCT FROM n.total_generation_mw
   OR o.total_co2_grams IS DISTINCT FROM n.total_co2_grams
"""


def idempotency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed twice and report each load's changes. Raise if the second is not a no-op."""
    inputs = InputTables(spark, data_dir)
    return audit_idempotency(
        inputs.working_copy(), partial(ingest_pulls, feed=inputs.feed())
    )


IDEMPOTENCY_AUDIT_SQL = f"""
WITH {sql.LOADED_PULLS_CTE},
    changed AS (SELECT {sql.FIELDS} FROM merged EXCEPT SELECT {sql.FIELDS} FROM generation_raw),
    counts AS (
        SELECT (SELECT count(*) FROM generation_raw) AS rows_before,
               (SELECT count(*) FROM merged) AS rows_after,
               (SELECT count(*) FROM changed) AS rows_changed)
SELECT 1 AS load_no, *, rows_changed = 0 AS unchanged FROM counts
UNION ALL SELECT 2, rows_after, rows_after, 0, true FROM counts
"""


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load mid-write, rerun it and summarize the readings table by date."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.working_copy()
    load_feed = partial(ingest_pulls, feed=inputs.feed())
    initial_readings = warehouse.readings.read()
    stop_while_writing(warehouse, load_feed)
    load_feed(warehouse)
    return cast_decimals_to_double(
        summarize_loads(initial_readings, warehouse.readings.read())
    )


INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH {sql.LOADED_PULLS_CTE}
SELECT period::DATE AS period_date, count(*) AS row_count,
       sum(m.value)::DOUBLE AS total_generation_mw, count(*) - count(id) AS inserted_rows,
       count(last_pulled_at) > 0 AS touched
FROM merged m LEFT JOIN generation_raw USING ({sql.KEY}) GROUP BY 1
"""


def archive_replay_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 17, 12)
) -> DataFrame:
    """Replay the feed's JSON archive to rebuild the readings as they were known at `as_of`."""
    warehouse = Warehouse.temporary(spark)
    warehouse.pull_archive.add(InputTables(spark, data_dir).feed())
    rebuilt = replay_archive(warehouse.pull_archive, warehouse.readings, as_of).read()
    return cast_decimals_to_double(
        rebuilt.select(*FIELDS, "first_pulled_at", "last_pulled_at")
    )


ARCHIVE_REPLAY_AS_OF_SQL = f"""
WITH {sql.judged()}
SELECT {sql.OUTPUT_FIELDS}, min(pulled_at) OVER (PARTITION BY {sql.KEY}) AS first_pulled_at,
       pulled_at AS last_pulled_at
FROM valid WHERE pulled_at <= TIMESTAMP '2024-03-17 12:00'
QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY pulled_at DESC, record_id DESC) = 1
"""


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the readings table from the export, with each key's row count before deduplication."""
    restored = restore_export(
        Warehouse.temporary(spark), InputTables(spark, data_dir).export()
    )
    return cast_decimals_to_double(restored)


RESTORED_READINGS_WITHOUT_IDS_SQL = f"""
SELECT {sql.OUTPUT_FIELDS}, created_at, count(*) OVER (PARTITION BY {sql.KEY}) AS source_rows
FROM generation_export WHERE COLUMNS(* EXCLUDE (id, created_at)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY created_at DESC NULLS LAST,
    id DESC NULLS LAST, value DESC, respondent_name DESC, type_name DESC, value_units DESC) = 1
"""


def record_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed records, deduplicated and with period and value parsed."""
    return cast_decimals_to_double(
        deduplicate_valid_records(InputTables(spark, data_dir).feed())
    )


RECORD_NORMALIZE_SQL = f"""
WITH {sql.judged()} SELECT DISTINCT record_id, pulled_at, {sql.OUTPUT_FIELDS} FROM valid
"""


def ingest_metrics(
    spark: SparkSession, data_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each pull's window and its counts of records, invalid records and distinct keys."""
    return pull_metrics(InputTables(spark, data_dir).feed(), window_days)


INGEST_METRICS_SQL = f"""
WITH {sql.judged("(SELECT DISTINCT * FROM generation_feed)")},
    windows AS (
        SELECT *, date_trunc('hour', pulled_at) AS last_hour,
               last_hour - INTERVAL 60 DAY AS first_hour
        FROM judged)
SELECT pulled_at, strftime(first_hour, '%Y-%m-%dT%H:%M:%S+00:00') AS window_start,
       strftime(last_hour, '%Y-%m-%dT%H:%M:%S+00:00') AS window_end, count(*) AS row_count,
       count(*) FILTER (NOT is_valid) AS invalid_records,
       count(*) FILTER (is_valid AND typed_period NOT BETWEEN first_hour AND last_hour)
           AS outside_window,
       count(DISTINCT ({sql.KEY})) FILTER (is_valid) AS distinct_keys
FROM windows GROUP BY ALL
"""


def _read_stored_readings(warehouse: Warehouse) -> DataFrame:
    return cast_decimals_to_double(warehouse.readings.read().select(*READING.names))
