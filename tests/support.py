"""Test data builders and result comparison helpers."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridcarbon import schemas
from gridcarbon.queries.inputs import TABLE_SCHEMAS
from gridcarbon.session import create_local_df

START_TIME = datetime(2024, 1, 1)
PULL_TIME = datetime(2024, 1, 10, 12, 30)


def at(hours):
    return START_TIME + timedelta(hours=hours)


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing keys with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_reading(hour, value, fuel="NG", **others):
    return {
        "period": at(hour),
        "respondent": "ISNE",
        "respondent_name": "New England",
        "fueltype": fuel,
        "type_name": "Natural Gas",
        "value": None if value is None else Decimal(str(value)),
        "value_units": "MW",
        "created_at": at(hour + 1),
        **others,
    }


def create_readings_df(spark, rows):
    """Create a readings DataFrame. Rows without an id get their 1-based position as the id."""
    return create_df(
        spark, schemas.READING, [{"id": n, **row} for n, row in enumerate(rows, 1)]
    )


def record(hour, value, pull=0, **others):
    """Build a feed record pulled `pull` hours after `PULL_TIME`."""
    return {
        **make_reading(hour, None),
        "pulled_at": PULL_TIME + timedelta(hours=pull),
        "period": f"{at(hour):%Y-%m-%dT%H}",
        "value": value,
        **others,
    }


def create_feed_df(spark, rows, first_id=1):
    rows_with_ids = [{"record_id": n, **row} for n, row in enumerate(rows, first_id)]
    return create_df(spark, schemas.FEED_RECORD, rows_with_ids)


def api_record(hour, value="1", **others):
    fields = record(hour, value, **others)
    return {name.replace("_", "-"): fields[name] for name in schemas.FIELDS}


def rows_of(result, *columns):
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def collect_as_dict(result, key, value):
    return dict(result.select(key, value).collect())


def get_physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def write_tables(data_dir, tables):
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that Arrow tables match in schema and values, ignoring row order (1e-9 tolerance for doubles)."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop(double_columns).to_pylist()
        == expected.drop(double_columns).to_pylist()
    )
    for name in double_columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )
