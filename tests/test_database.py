"""Tests for JDBC reads and writes, using the embedded database bundled with Spark."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, col, lit, raise_error, spark_partition_id

from gridcarbon.sources.database import URL_SETTING, get_database
from tests.support import at, make_reading, create_readings_df, rows_of


@pytest.fixture(scope="module")
def database(spark):
    return get_database(spark)


@pytest.fixture(scope="module")
def readings(spark):
    names = ["Grid", "Grid ", "電力網 'x' \U0001f600"]
    rows = [
        make_reading(hour, "-0.05", respondent_name=names[hour % 3])
        for hour in range(50)
    ]
    return create_readings_df(
        spark, [*rows, make_reading(0, None, period=None, created_at=at(1e-9))]
    )


def test_replace_table_creates_then_overwrites(database, readings):
    assert not database.has_table("marts.copy")
    database.replace_table("marts.copy", readings)
    assert rows_of(database.read_table("marts.copy", "period")) == rows_of(readings)

    single_row_df = readings.filter("id = 1")
    database.replace_table("marts.copy", single_row_df)
    assert rows_of(database.read_table("marts.copy", "period")) == rows_of(
        single_row_df
    )


def test_replace_since_overwrites_only_recent_rows(database, readings):
    database.replace_table("recent", readings)
    revised_df = readings.filter("id != 50").withColumn(
        "value", lit(7).cast("decimal(15,2)")
    )
    database.replace_since("recent", revised_df, "period", since=at(48))
    expected_df = readings.filter("id NOT IN (49, 50)").union(
        revised_df.filter("id = 49")
    )
    assert rows_of(database.read_table("recent", "period")) == rows_of(expected_df)


def test_failed_write_preserves_existing_rows(database, readings):
    database.replace_table("kept", readings)
    failing_df = readings.withColumn(
        "id", coalesce(raise_error("lost").cast("long"), "id")
    )
    with pytest.raises(Exception, match="lost"):
        database.replace_table("kept", failing_df)
    assert rows_of(database.read_table("kept", "period")) == rows_of(readings)


def test_task_retry_does_not_leave_duplicate_rows(database, readings, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_with_task_retry(writer, *args):
        monkeypatch.undo()
        original_jdbc(readings.limit(5).write, *args)
        original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_task_retry)
    database.replace_table("retried", readings)
    assert rows_of(database.read_table("retried", "period")) == rows_of(readings)


def test_read_window_is_partitioned_and_includes_both_bounds(database, readings):
    database.replace_table("windowed", readings)
    window_df = database.read_window("windowed", now=at(40.9), days=1)
    assert rows_of(window_df, "period") == {(at(hour),): 1 for hour in range(16, 41)}
    assert window_df.select(spark_partition_id()).distinct().count() > 1


def test_jdbc_url_is_read_from_session_config(spark):
    session = spark.newSession()
    # Dummy host and password.
    session.conf.set(URL_SETTING, "jdbc:postgresql://db.invalid/grid?password=made-up")
    configured_db = get_database(session)
    assert configured_db.url.startswith("jdbc:postgresql:")
    assert "made-up" not in repr(configured_db)


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.usefixtures("jvm_in_new_york")
@pytest.mark.parametrize("change_day", [datetime(2023, 11, 5), datetime(2024, 3, 10)])
def test_timestamps_are_preserved_across_dst_transitions(spark, database, change_day):
    times = [change_day + timedelta(hours=hour) for hour in range(9)]
    rows = [
        make_reading(0, 1, id=t.hour, period=t, created_at=t.replace(microsecond=7))
        for t in times
    ]
    readings_df = create_readings_df(spark, rows)
    database.replace_table("zoned", readings_df)
    database.replace_since("zoned", readings_df, "period", since=times[2])

    # A round trip would mask a constant offset, so extract the day and hour in the database.
    subquery = '(SELECT "id", DAY("period") AS d, HOUR("period") AS h FROM zoned) held'
    expected = {(time.hour, time.day, time.hour): 1 for time in times}
    assert rows_of(spark.read.jdbc(database.url, subquery)) == expected
    assert rows_of(database.read_table("zoned", "period")) == rows_of(readings_df)
    window_df = database.read_window("zoned", times[2], days=1)
    assert rows_of(window_df) == rows_of(readings_df.filter("id < 3"))


def test_replace_since_overwrites_whole_days_in_daily_table(database, readings):
    daily_df = readings.filter("id IN (1, 25)").select(
        col("period").cast("date").alias("day"), "id"
    )
    database.replace_table("days", daily_df)
    database.replace_since(
        "days", daily_df.withColumn("id", -col("id")), "day", since=at(30)
    )
    stored_df = database.spark.read.jdbc(database.url, "days")
    assert rows_of(stored_df) == {(date(2024, 1, 1), 1): 1, (date(2024, 1, 2), -25): 1}
