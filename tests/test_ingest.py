"""Tests for ingestion jobs, idempotency and fault-injection checks, and table recovery."""

from itertools import count

import pytest

from gridcarbon.operators.numbering import MAX_ID
from gridcarbon.operators.records import valid_records
from gridcarbon.plans.audit import (
    NotIdempotentError,
    audit_idempotency,
    stop_while_writing,
)
from gridcarbon.plans.recovery import restore_export
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.schemas import READING
from tests.support import (
    collect_as_dict,
    create_feed_df,
    make_reading,
    create_readings_df,
    record,
    rows_of,
)

PULL_HOUR = 9 * 24 + 12


def test_audit_detects_non_idempotent_load(spark, warehouse):
    hours = count()

    def load(target):
        target.readings.upsert(
            valid_records(create_feed_df(spark, [record(next(hours), "1")]))
        )

    with pytest.raises(NotIdempotentError, match="from 1 to 2 rows"):
        audit_idempotency(warehouse, load)


@pytest.mark.parametrize("drill", [audit_idempotency, stop_while_writing])
def test_audit_and_fault_injection_propagate_load_errors(spark, warehouse, drill):
    with pytest.raises(Exception, match="disk full"):
        drill(
            warehouse, lambda _: spark.sql("SELECT raise_error('disk full')").collect()
        )


def test_restore_accounts_for_every_row_and_is_idempotent(spark, warehouse, tmp_path):
    export_rows = [
        *[make_reading(0, 1, id=1)] * 3,
        make_reading(0, 9, id=50, created_at=None),
        make_reading(1, 2, id=2),
        make_reading(2, 3, id=2),
        make_reading(3, 4, id=None),
        *[make_reading(4, None, id=99)] * 2,
    ]
    restored_df = restore_export(warehouse, create_readings_df(spark, export_rows))
    assert collect_as_dict(restored_df, "value", "source_rows") == {
        1: 4,
        2: 1,
        3: 1,
        4: 1,
    }
    ids_by_value = collect_as_dict(restored_df, "value", "id")
    assert ids_by_value.pop(1) == 1
    assert len(set(ids_by_value.values())) == 3
    assert min(ids_by_value.values()) > 99

    quarantine_df = spark.read.parquet(f"{warehouse.folder.uri}/quarantine/export_rows")
    counts_by_reason = collect_as_dict(quarantine_df, "reason", "copies")
    assert counts_by_reason == {"repeated": 2, "superseded": 1, "incomplete": 2}

    second_restore_df = restore_export(
        Warehouse(spark, tmp_path / "again"), restored_df.select(*READING.names)
    )
    assert rows_of(second_restore_df, *READING.names) == rows_of(
        restored_df, *READING.names
    )


def test_restore_handles_export_with_max_id_and_null_id(spark, warehouse):
    export_rows = [
        make_reading(0, 1, id=MAX_ID),
        make_reading(1, 2, id=None),
        make_reading(2, None, id=2),
    ]
    ids_by_value = collect_as_dict(
        restore_export(warehouse, create_readings_df(spark, export_rows)), "value", "id"
    )
    assert ids_by_value[1] == MAX_ID and ids_by_value[2] not in (None, 2, MAX_ID)
