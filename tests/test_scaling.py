"""Tests that loads and reports minimize shuffles and keep task sizes bounded as data grows."""

import gzip
import re
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridcarbon import tasks
from gridcarbon.monitoring.plausibility import find_stuck_values
from gridcarbon.monitoring.revisions import revision_history
from gridcarbon.operators import slices
from gridcarbon.operators.checks import find_duplicate_keys, run_checks
from gridcarbon.operators.records import valid_records
from gridcarbon.operators.restore import deduplicate_export, get_rejected_rows
from gridcarbon.operators.snapshots import find_changed_keys
from gridcarbon.plans.recovery import replay_archive
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.queries.loading import record_normalize
from gridcarbon.schemas import KEY_COLUMNS
from gridcarbon.scratch import materialize
from tests.support import (
    PULL_TIME,
    at,
    collect_as_dict,
    create_feed_df,
    get_physical_plan,
    make_reading,
    create_readings_df,
    record,
    rows_of,
    write_tables,
)


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of each Parquet and JSON write.

    Return a function that concatenates the plans captured so far, optionally filtered by a
    substring of the output path.
    """
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, path, **options):
            plans.append((path, get_physical_plan(writer._df)))
            write(writer, path, **options)

        return wrapper

    for method_name in ("parquet", "json"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            with_plan_capture(getattr(DataFrameWriter, method_name)),
        )
    return lambda path_filter="": "\n".join(
        plan for path, plan in plans if path_filter in path
    )


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Force any input file to use the maximum partition count, and return that count."""
    monkeypatch.setattr(tasks, "PARTITION_BYTES", 1)
    monkeypatch.setattr(tasks, "MAX_TASKS", spark.sparkContext.defaultParallelism + 9)
    return tasks.MAX_TASKS


def shuffles(plan):
    """Return the partition count of each hash shuffle, in reverse execution order."""
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ]


def get_shuffled_columns(plan):
    """Return the ordered input columns of each hash shuffle."""
    projections = re.findall(r"Exchange hashpartitioning.*\n.*Project \[(.*)\]", plan)
    return [
        re.findall(r"(\w+)#\d+L?(?=, \w+#|, \w*\(|, null|$)", projection)
        for projection in projections
    ]


def get_compression_codecs(df):
    """Return the compression codecs of a DataFrame's non-empty Parquet input files."""
    footers = [pq.read_metadata(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_nested_bounded_tasks_use_largest_input_and_restore_config(spark, tiny_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    df = materialize(session.range(9))
    original_conf = session.conf.getAll
    with tasks.bounded_tasks(df):
        with tasks.bounded_tasks(session.range(0)):
            assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(2**20)
        assert shuffles(get_physical_plan(df.distinct())) == [tiny_tasks]
    assert session.conf.getAll == original_conf


def test_archive_shuffles_new_pulls_once_and_completes_partial_pulls(
    spark, warehouse, writes
):
    archive = warehouse.pull_archive
    feed = create_feed_df(
        spark, [record(0, "1"), record(1, "2", pull=1), record(2, "3", pull=1)]
    )
    archive.add(feed.filter("record_id = 1"))
    assert len(shuffles(writes("/archive/pulls"))) == 1
    archive.add(feed.filter("record_id <= 2"))
    assert "LeftAnti" not in writes("/archive/pulls")
    archive.add(feed.union(feed))
    assert rows_of(archive.records(), *feed.columns) == rows_of(feed)


def test_upsert_shuffles_each_side_once_and_splits_large_date_partitions(
    spark, writes, monkeypatch
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 2)
    table = Warehouse.temporary(spark).readings
    table.import_rows(
        create_readings_df(
            spark, [make_reading(0, 1, respondent=name) for name in "ABCC"]
        )
    )
    feed = create_feed_df(spark, [record(0, "2", respondent=name) for name in "BCDD"])
    stored = table.upsert(valid_records(feed)).read()
    expected = {("A", 1): 1, ("B", 2): 1, ("C", 2): 2, ("D", 2): 1}
    assert rows_of(stored, "respondent", "value") == expected
    assert len(rows_of(stored, "id")) == 5
    assert "InMemoryRelation" not in writes()
    assert len(shuffles(writes())) == 3


def test_find_changed_keys_uses_one_shuffle(spark):
    before = create_readings_df(
        spark, [make_reading(0, 1), make_reading(1, 2), make_reading(2, 3)]
    )
    after = create_readings_df(
        spark, [make_reading(0, 1), make_reading(1, 9), make_reading(3, 3)]
    )
    changed = find_changed_keys(before, after)
    assert len(shuffles(get_physical_plan(changed))) == 1
    assert rows_of(changed) == {(at(hour), "ISNE", "NG"): 1 for hour in (1, 2, 3)}


def test_fuel_mix_refresh_uses_one_shuffle(
    spark, warehouse, factors, writes, monkeypatch
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 1)
    rows = [
        make_reading(0, 1),
        make_reading(0, 3, "COL"),
        make_reading(0, 5, respondent="PJM"),
    ]
    warehouse.marts.refresh(
        warehouse.readings.import_rows(create_readings_df(spark, rows)), factors
    )
    mix = warehouse.marts.fuel_mix.read()
    assert collect_as_dict(mix, "generation_mw", "generation_share") == {
        1: 0.25,
        3: 0.75,
        5: 1,
    }
    assert len(shuffles(writes("/marts/fuel_mix"))) == 1


def test_find_stuck_values_scales_partitions_and_merges_runs_across_blocks(
    spark, tiny_tasks
):
    # A weekly block boundary falls between hours 71 and 72.
    stuck_values = {
        **dict.fromkeys(range(60, 63), 4),
        **dict.fromkeys(range(69, 75), 5),
    }
    readings = create_readings_df(
        spark,
        [make_reading(hour, stuck_values.get(hour, hour)) for hour in range(58, 80)],
    )
    runs = find_stuck_values(materialize(readings), min_hours=6)
    assert shuffles(get_physical_plan(runs))[-1] == tiny_tasks
    assert rows_of(runs, "run_start", "hours", "value") == {(at(69), 6, 5): 1}


def test_record_deduplication_scales_partitions_with_input_size(
    spark, tmp_path, tiny_tasks
):
    feed = [record(0, "1", record_id=record_id) for record_id in (1, 1, 2)]
    records = record_normalize(spark, write_tables(tmp_path, {"generation_feed": feed}))
    assert shuffles(get_physical_plan(records)) == [tiny_tasks]
    assert "Aggregate" not in get_physical_plan(records).partition("Exchange")[2]
    assert rows_of(records, "record_id") == {(1,): 1, (2,): 1}


def test_quarantine_shuffles_only_duplicate_key_and_incomplete_rows(spark):
    export = create_readings_df(
        spark,
        [
            make_reading(0, 1),
            make_reading(0, 2),
            make_reading(1, 3),
            make_reading(2, None),
        ],
    )
    rejected = get_rejected_rows(export, materialize(deduplicate_export(export)))
    assert (
        "Join" in get_physical_plan(rejected).rpartition("Exchange hashpartitioning")[2]
    )
    assert collect_as_dict(rejected, "reason", "value") == {
        "superseded": 1,
        "incomplete": None,
    }


def test_archive_replay_scans_once_without_caching(spark, warehouse, writes):
    warehouse.pull_archive.add(
        create_feed_df(spark, [record(0, "1"), record(0, "2", pull=1)])
    )
    rebuilt = replay_archive(warehouse.pull_archive, warehouse.readings, PULL_TIME)
    assert rows_of(rebuilt.read(), "value") == {(1,): 1}
    assert re.findall("FileScan json|InMemoryRelation", writes()) == ["FileScan json"]


def test_find_duplicate_keys_scales_partitions_with_input_size(
    spark, writes, tiny_tasks
):
    rows = [
        make_reading(0, 1, None),
        make_reading(0, 1, None),
        make_reading(0, 2, None),
        make_reading(1, 1),
    ]
    duplicates = find_duplicate_keys(
        materialize(create_readings_df(spark, rows)), KEY_COLUMNS, "value"
    )
    assert rows_of(duplicates) == {(at(0), "ISNE", None, 3, 2): 1}
    assert set(shuffles(writes())) == {tiny_tasks}


def test_revision_history_uses_one_shuffle_scaled_to_input_size(spark, tiny_tasks):
    feed = create_feed_df(
        spark, [record(0, value, pull) for pull, value in enumerate("112")]
    )
    history = revision_history(valid_records(materialize(feed)))
    assert shuffles(get_physical_plan(history)) == [tiny_tasks]
    assert rows_of(history, "version_no", "value", "pulls") == {
        (1, 1, 2): 1,
        (2, 2, 1): 1,
    }


def test_compact_files_halve_max_partition_bytes(spark):
    df = spark.range(9)
    conf_key = "spark.sql.files.maxPartitionBytes"
    with tasks.bounded_tasks(df):
        with tasks.bounded_tasks(df, compact=True):
            assert int(spark.conf.get(conf_key)) == tasks.SCAN_BYTES // 2
        assert int(spark.conf.get(conf_key)) == tasks.SCAN_BYTES


def test_marts_compute_emissions_after_a_single_shuffle(
    spark, factors, writes, monkeypatch
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 1)
    warehouse = Warehouse.temporary(spark)
    rows = [
        make_reading(0, 1),
        make_reading(0, 3, "COL"),
        make_reading(1, 2),
        make_reading(0, 5, respondent="PJM"),
    ]
    warehouse.marts.refresh(
        warehouse.readings.import_rows(create_readings_df(spark, rows)), factors
    )
    hourly = warehouse.marts.hourly.read()
    daily = warehouse.marts.daily.read()
    assert rows_of(hourly, "total_generation_mw") == {(4,): 1, (2,): 1, (5,): 1}
    assert rows_of(daily, "hours", "total_generation_mw") == {(2, 6): 1, (1, 5): 1}
    for plan in map(writes, ["/marts/hourly_intensity", "/marts/fuel_mix"]):
        assert len(shuffles(plan)) == 1
        assert "co2_grams" not in plan.partition("Exchange")[2]


def test_archive_files_compress_better_than_gzip_level_1(spark, warehouse, tmp_path):
    rows = [record(n // 9, str(n * n % 997), fueltype=f"F{n % 9}") for n in range(900)]
    feed = create_feed_df(spark, rows)
    warehouse.pull_archive.add(feed)
    assert rows_of(warehouse.pull_archive.records(), *feed.columns) == rows_of(feed)
    (compressed,) = [file.read_bytes() for file in tmp_path.rglob("part-*.json.gz")]
    assert len(compressed) < 0.9 * len(
        gzip.compress(gzip.decompress(compressed), compresslevel=1)
    )
