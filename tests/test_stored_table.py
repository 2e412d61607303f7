"""Tests for upserts and the guarantees of the underlying versioned table."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from gridcarbon.operators.numbering import (
    MAX_ID,
    assign_missing_ids,
    with_task_row_numbers,
)
from gridcarbon.operators.records import valid_records
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.sources.versions import ConcurrentWriteError
from tests.support import (
    PULL_TIME,
    at,
    create_feed_df,
    make_reading,
    create_readings_df,
    record,
    rows_of,
)


@pytest.fixture
def table(spark, warehouse):
    seed_rows = [
        make_reading(0, 10, id=7),
        make_reading(1, 20, id=900, created_at=None),
        make_reading(24, 30, id=8),
    ]
    warehouse.readings.import_rows(create_readings_df(spark, seed_rows))
    return warehouse.readings


def load(table, *records):
    return table.upsert(valid_records(create_feed_df(table.folder.spark, records)))


def test_updates_preserve_id_and_created_at(table):
    load(table, record(0, "11", respondent_name="Renamed"), record(1, "21"))
    assert set(
        rows_of(table.read(), "id", "respondent_name", "value", "created_at")
    ) == {
        (7, "Renamed", 11, at(1)),
        (900, "New England", 21, None),
        (8, "New England", 30, at(25)),
    }


def test_inserts_get_new_ids_and_created_at_from_first_pull(table):
    load(table, record(5, "2", pull=1), record(5, "1"), record(5, "3", pull=1))
    load(table, record(-24, "4"))
    inserted = table.read().filter("id > 900")
    assert set(rows_of(inserted, "value", "created_at")) == {
        (3, PULL_TIME),
        (4, PULL_TIME),
    }
    assert len(rows_of(table.read(), "id")) == 5


def test_upsert_is_idempotent(table):
    records = record(0, "11"), record(5, "1")
    assert rows_of(load(table, *records).read()) == rows_of(
        load(table, *records).read()
    )


def test_older_pull_inserts_new_keys_without_overwriting_newer_values(table):
    load(table, record(0, "12", pull=1))
    loaded = (
        load(table, record(0, "11"), record(5, "1")).read().filter("last_record_id > 0")
    )
    assert set(rows_of(loaded, "value", "last_pulled_at")) == {
        (12, PULL_TIME + timedelta(hours=1)),
        (1, PULL_TIME),
    }


def test_only_affected_date_partitions_are_rewritten(table):
    before = table.snapshot()
    assert load(table, record(0, "11")).dates_changed_from(before.parts) == {
        "2024-01-01"
    }
    assert [path.rpartition("=")[2] for path in table.unused_folders()] == [
        "2024-01-01"
    ]


def test_empty_load_does_not_create_a_version(table):
    before = table.snapshot()
    assert load(table) == before == table.create_if_absent()


def test_snapshot_is_isolated_from_later_writes(table):
    before = table.read()
    load(table, record(0, "11"))
    assert set(rows_of(before, "value")) == {(10,), (20,), (30,)}


def test_uncommitted_files_are_not_visible_to_readers(table):
    before = rows_of(table.read())
    table.write_parts(table.arrange(table.read()))
    assert rows_of(table.read()) == before


def test_write_from_stale_snapshot_raises_concurrent_write_error(table):
    stale = table.snapshot()
    latest = load(table, record(0, "11"))
    with pytest.raises(ConcurrentWriteError):
        stale.replace(stale.read())
    assert table.snapshot() == latest


def test_import_rejects_non_empty_table(spark, table):
    with pytest.raises(ValueError, match="already holds rows"):
        table.import_rows(create_readings_df(spark, [make_reading(0, 1)]))


def test_new_table_is_empty_with_expected_schema(spark, warehouse):
    created = warehouse.readings.create_if_absent()
    assert created.version == 1
    assert created.read().isEmpty()
    assert dict(created.read().dtypes)["value"] == "decimal(15,2)"
    assert (
        spark.sql(warehouse.catalog.query_for(created)).dtypes == created.read().dtypes
    )


def test_catalog_query_reads_version_spanning_multiple_loads(spark, warehouse, table):
    current = load(table, record(0, "11"))
    assert rows_of(spark.sql(warehouse.catalog.query_for(current))) == rows_of(
        current.read()
    )


def test_ids_are_unique_across_partitions(spark):
    without_ids = spark.range(0, 5000, numPartitions=13).withColumn(
        "id", lit(None).cast("long")
    )
    with_ids, last_id = assign_missing_ids(
        with_task_row_numbers(without_ids), 41, lambda: spark.range(42)
    )
    ids = {row.id for row in with_ids.collect()}
    assert len(ids) == 5000
    assert min(ids) == 42 and max(ids) <= last_id < 5100


def test_inserts_get_unused_ids_when_max_id_exists(spark, warehouse):
    existing_ids = [MAX_ID, -1, *range(1, 20)]
    table = warehouse.readings
    table.import_rows(
        create_readings_df(
            spark, [make_reading(n, 1, id=i) for n, i in enumerate(existing_ids)]
        )
    )
    for start_hour in (30, 33):
        load(table, *(record(start_hour + n, "1") for n in range(3)))
    assert len({row.id for row in table.read().collect()} - {None, *existing_ids}) == 6


def test_first_pulled_at_is_independent_of_load_order(table):
    load(table, record(5, "2", pull=24))
    loaded = load(table, record(5, "1")).read().filter("id > 900")
    actual = rows_of(loaded, "value", "first_pulled_at", "last_pulled_at")
    assert actual == {(2, PULL_TIME, PULL_TIME + timedelta(days=1)): 1}


def test_reopened_table_keeps_original_bucket_count(spark, warehouse, table):
    reopened = Warehouse(spark, warehouse.folder.uri, buckets=3).readings
    assert load(reopened, record(0, "11")).read().count() == table.read().count() == 3
