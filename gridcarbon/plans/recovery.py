"""Rebuild the readings table from the JSON archive or from an export."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridcarbon.functions.time import as_utc, utc_literal
from gridcarbon.operators.joins import broadcast_if_small
from gridcarbon.operators.records import valid_records
from gridcarbon.operators.restore import (
    deduplicate_export,
    nullify_duplicate_ids,
    get_rejected_rows,
)
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.schemas import KEY_COLUMNS, READING
from gridcarbon.scratch import materialize
from gridcarbon.session import run_concurrently
from gridcarbon.sources.archive import PullArchive
from gridcarbon.sources.dated_table import Snapshot
from gridcarbon.sources.readings_table import ReadingsTable
from gridcarbon.tasks import bounded_tasks


def replay_archive(
    archive: PullArchive, table: ReadingsTable, as_of: datetime
) -> Snapshot:
    """Upsert the valid archived records pulled at or before `as_of`, without reading later runs.

    On an empty table this is a point-in-time restore of the readings. A corrupt archive file
    fails the job before anything is written.
    """
    cutoff = f"{as_utc(as_of):%Y%m%dT%H%M%SZ}"
    records = archive.records(
        [timestamp for timestamp in archive.run_stamps() if timestamp <= cutoff]
    )
    return table.upsert(
        valid_records(records.filter(col("pulled_at") <= utc_literal(as_of)))
    )


def restore_export(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Populate an empty readings table with one complete row per key of an unconstrained export.

    A row keeps its id unless another retained row shares it. Rows rejected as 'incomplete',
    'superseded' or 'repeated' are quarantined. Returns the stored rows, with the number of
    candidate rows for each key in `source_rows`.
    """
    with bounded_tasks(export):
        deduplicated = materialize(deduplicate_export(export))
        _, snapshot = run_concurrently(
            warehouse.spark,
            lambda: warehouse.keep(
                "quarantine/export_rows", get_rejected_rows(export, deduplicated)
            ),
            lambda: warehouse.readings.import_rows(
                nullify_duplicate_ids(deduplicated), reserved=export
            ),
        )
    duplicate_keys = broadcast_if_small(
        deduplicated.filter("source_rows > 1").select(*KEY_COLUMNS, "source_rows")
    )
    with_counts = (
        snapshot.read()
        .join(duplicate_keys, list(KEY_COLUMNS), "left")
        .fillna({"source_rows": 1})
    )
    return with_counts.select(*READING.names, "source_rows")
