"""Parallel reads and writes of relational database tables over JDBC.

JDBC converts timestamps through the JVM time zone, which shifts them and loses the hours around a
daylight saving transition. They are therefore transferred as strings and cast in the database.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from gridcarbon.functions.time import as_utc, utc_literal
from gridcarbon.operators.pulls import WINDOW_DAYS, window_bounds
from gridcarbon.schemas import DATE, UTC_TIME
from gridcarbon.scratch import create_scratch_folder

URL_SETTING = "spark.gridcarbon.jdbc.url"
BATCH_SIZE = 1000

_MAX_WRITE_ATTEMPTS = 3
_RANGE_COLUMN = '"range_time"'
# Predicate pushdown is disabled because database comparisons may ignore case or trailing spaces.
_READ_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "pushDownPredicate": "false",
}
_SQL_TYPES = {
    "string": "VARCHAR(32672)",
    "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE PRECISION",
}
# Use table-level locking, since Derby otherwise holds an in-memory lock for every inserted row.
_BULK_LOAD_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
    "derby.storage.pageSize": "32768",
}


class _TimestampConversions(NamedTuple):
    """SQL templates for converting between strings and timestamps."""

    from_text: str
    to_text: str


_STANDARD_CONVERSIONS = _TimestampConversions(
    "CAST({0} AS TIMESTAMP)", "CAST({0} AS VARCHAR(32))"
)
# Derby applies the JVM time zone to full timestamp casts and literals. These expressions avoid it.
_DERBY_CONVERSIONS = _TimestampConversions(
    "TIMESTAMP(TRIM({0}))",
    "CAST(CAST({0} AS DATE) AS CHAR(10)) || ' ' || CAST(CAST({0} AS TIME) AS CHAR(8))"
    " || SUBSTR(CAST({0} AS VARCHAR(32)), 20)",
)


@dataclass(frozen=True)
class Database:
    """A JDBC client. The URL and properties may contain secrets, so `repr` omits them."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite `table` with `df`, creating the table if it does not exist.

        Existing rows are replaced in a single transaction, so readers see either the old data or
        the new data. The table's grants, indexes and views are preserved.
        """
        self._swap_in(table, df, f"DELETE FROM {table}")

    def replace_since(
        self, table: str, df: DataFrame, time_column: str, since: datetime
    ) -> None:
        """Like `replace_table`, for rows at or after `since`. Older rows are not sent or modified.

        If `time_column` is a date column, the entire day containing `since` is replaced.
        """
        if df.schema[time_column].dataType == DATE:
            start_date = as_utc(since).date()
            start = lit(start_date)
            start_sql = f"'{start_date}'"
        else:
            start = utc_literal(since)
            start_sql = self._moment(as_utc(since))
        delete_statement = (
            f"DELETE FROM {table} WHERE {_quote_identifier(time_column)} >= {start_sql}"
        )
        self._swap_in(table, df.filter(col(time_column) >= start), delete_statement)

    def read_table(self, table: str, time_column: str) -> DataFrame:
        """Read all rows of `table` in parallel, range-partitioned on a timestamp column."""
        column = _quote_identifier(time_column)
        bounds_query = f'(SELECT min({column}) AS "low", max({column}) AS "high" FROM {table}) extremes'
        min_time, max_time = self._read_ranges(bounds_query, "low", None).first()
        if min_time is None:
            return self._read_ranges(table, time_column, None)
        boundaries = self._cuts(min_time, max_time)[1:-1] or [self._moment(min_time)]
        outer_predicates = [
            f"{_RANGE_COLUMN} < {boundaries[0]} OR {_RANGE_COLUMN} IS NULL",
            f"{_RANGE_COLUMN} >= {boundaries[-1]}",
        ]
        return self._read_ranges(
            table, time_column, outer_predicates + _build_range_predicates(boundaries)
        )

    def read_window(
        self, table: str, now: datetime, days: int = WINDOW_DAYS
    ) -> DataFrame:
        """Read the window of readings ending at `now` in parallel, range-partitioned on `period`."""
        start, end = window_bounds(now, days)
        boundaries = self._cuts(start, end + timedelta(microseconds=1))
        return self._read_ranges(table, "period", _build_range_predicates(boundaries))

    def has_table(self, table: str) -> bool:
        """Return whether `table` exists. The name is unquoted and may be schema-qualified."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            schema, _, name = normalized_name.rpartition(".")
            result_set = metadata.getTables(
                None, schema or connection.getSchema(), name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
            return False

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _swap_in(self, table: str, df: DataFrame, delete_statement: str) -> None:
        """Load `df` into a staging table, then copy it into `table` in a single transaction."""
        staging_df, select_list = self._for_sending(df)
        column_list = ", ".join(map(_quote_identifier, df.columns))
        create_statement = f"CREATE TABLE {table} ({_build_column_definitions(df)})"
        staging_table = f"{table}_{uuid4().hex[:8]}"
        self.execute(
            f"CREATE TABLE {staging_table} ({_build_column_definitions(staging_df)})"
        )
        try:
            self._fill(staging_table, staging_df)
            self.execute(
                delete_statement if self.has_table(table) else create_statement,
                f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _for_sending(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Return `df` with timestamps cast to strings, and the SQL select list that restores them.

        Some databases reject null strings from Spark, so nulls are encoded in separate flag columns.
        """
        staging_df = df
        select_exprs = []
        timestamp_columns = _get_timestamp_columns(df)
        for index, (name, dtype) in enumerate(df.dtypes):
            select_expr = _quote_identifier(name)
            flag_column = f"has_column_{index}"
            if name in timestamp_columns:
                select_expr = self._conversions.from_text.format(select_expr)
            if name in timestamp_columns or dtype == "string":
                string_value = coalesce(col(name).cast("string"), lit(""))
                staging_df = staging_df.withColumns(
                    {name: string_value, flag_column: isnotnull(name).cast("int")}
                )
                select_expr = f"CASE WHEN {_quote_identifier(flag_column)} = 1 THEN {select_expr} END"
            select_exprs.append(select_expr)
        return staging_df, ", ".join(select_exprs)

    def _fill(self, table: str, df: DataFrame) -> None:
        """Insert each row of `df` exactly once.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        A row count check detects this, and the table is then cleared and reloaded.
        """
        options = {"batchsize": str(BATCH_SIZE), **self.properties}
        # Repartitioning caps the connection count without reducing upstream parallelism.
        repartitioned_df = df.repartition(self.max_connections, *df.columns)
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            repartitioned_df.write.jdbc(self.url, table, "append", options)
            (actual_count,) = self._read(
                f"(SELECT count(*) AS held FROM {table}) counted"
            ).first()
            if actual_count == expected_count:
                return
            self.execute(f"DELETE FROM {table}")
        raise RuntimeError(f"Repeated tasks kept doubling rows in {table}")

    def _read_ranges(
        self, table: str, time_column: str, predicates: list[str] | None
    ) -> DataFrame:
        source_df = self._read(table)
        timestamp_columns = _get_timestamp_columns(source_df)
        select_exprs = {
            _quote_identifier(name): _quote_identifier(name)
            for name in source_df.columns
        }
        select_exprs |= {
            name: self._conversions.to_text.format(name)
            for name in map(_quote_identifier, timestamp_columns)
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in select_exprs.items()
        )
        query = f"(SELECT {select_list}, {_quote_identifier(time_column)} AS {_RANGE_COLUMN} FROM {table}) converted"
        raw_df = self._read(query, predicates).select(*source_df.columns)
        return raw_df.withColumns(
            {name: col(name).cast(UTC_TIME) for name in timestamp_columns}
        )

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {**_READ_OPTIONS, **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _cuts(self, start: datetime, end: datetime) -> list[str]:
        boundary_indexes = range(self.max_connections + 1)
        return [
            self._moment(start + (end - start) * i / self.max_connections)
            for i in boundary_indexes
        ]

    def _moment(self, timestamp: datetime) -> str:
        return self._conversions.from_text.format(f"'{timestamp}'")

    @property
    def _conversions(self) -> _TimestampConversions:
        return (
            _DERBY_CONVERSIONS
            if self.url.startswith("jdbc:derby:")
            else _STANDARD_CONVERSIONS
        )

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def get_database(spark: SparkSession) -> Database:
    """Return the database configured on the session, or create an embedded one if none is set.

    The embedded database uses the Derby bundled with Spark. It opens no port and is visible only
    to its own process, so it works in local mode but not on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    return _create_embedded_database(spark)


def _create_embedded_database(spark: SparkSession) -> Database:
    scheme, _, db_dir, *_ = urlparse(create_scratch_folder(spark, "database").uri)
    if scheme != "file":
        raise RuntimeError(
            f"An embedded database cannot live on {scheme}; set {URL_SETTING}"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    database = Database(spark, f"jdbc:derby:{db_dir}/data;create=true")
    for name, value in _BULK_LOAD_SETTINGS.items():
        database.execute(
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
        )
    # The settings take effect after a restart. Derby raises an error even on a clean shutdown.
    with suppress(Py4JJavaError):
        Database(spark, f"jdbc:derby:{db_dir}/data;shutdown=true").execute()
    return database


def _quote_identifier(column: str) -> str:
    return f'"{column}"'


def _get_timestamp_columns(df: DataFrame) -> list[str]:
    return [column.name for column in df.schema if column.dataType == UTC_TIME]


def _build_range_predicates(boundaries: list[str]) -> list[str]:
    return [
        f"{_RANGE_COLUMN} >= {lower} AND {_RANGE_COLUMN} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]


def _build_column_definitions(df: DataFrame) -> str:
    return ", ".join(
        f"{_quote_identifier(name)} {_SQL_TYPES.get(dtype, dtype)}"
        for name, dtype in df.dtypes
    )
