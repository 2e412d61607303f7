"""Raw JSON archives of all ingested data, valid or not, from which tables can be rebuilt.

Files are gzipped JSON Lines, and each line is an envelope in the API's response format. Writes
are append-only and idempotent, so the next write completes one that was interrupted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    expr,
    floor,
    get,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from gridcarbon.functions.time import day_of, run_stamp
from gridcarbon.operators.joins import prepare_lookup
from gridcarbon.operators.slices import reorder_columns_for_shuffle, cluster_by_series
from gridcarbon.schemas import FIELDS, INT, LONG, TEXT, UTC_TIME, build_schema
from gridcarbon.session import direct_listing
from gridcarbon.sources.envelopes import (
    RECORDS_TYPE,
    RESPONSE_SCHEMA,
    build_response_struct,
)
from gridcarbon.sources.folder import Folder
from gridcarbon.tasks import bounded_tasks

RECORDS_PER_ENVELOPE = 1000

_ENVELOPES_PER_FILE = 250
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {**_JSON_OPTIONS, "mode": "FAILFAST", "ignoreCorruptFiles": "false"}
_WRITE_OPTIONS = {**_JSON_OPTIONS, "ignoreNullFields": "false", "compression": "gzip"}


class CorruptArchiveError(RuntimeError):
    """Raised when an archive file is truncated, so a rebuild from it would be incomplete."""


class _Archive:
    """Base class for envelope archives partitioned by the column named in `partition`."""

    schema: StructType
    partition: str

    def __init__(self, folder: Folder):
        self.folder = folder

    def envelopes(self, partition_values: list[str] | None = None) -> DataFrame:
        """Read envelopes from the given partitions (default: all). Truncated files fail the read."""
        partition_values = (
            self._values() if partition_values is None else partition_values
        )
        partition_dirs = [f"{self.partition}={value}" for value in partition_values]
        # Spark silently skips zero-byte files. Any other truncation fails during decompression.
        if partition_dirs and (
            empty_files := self.folder.empty_files(
                f"{{{','.join(partition_dirs)}}}/part-*"
            )
        ):
            raise CorruptArchiveError(f"Archive file {empty_files[0]} is empty")
        reader = self.folder.spark.read.schema(self.schema).format("json")
        if partition_dirs:
            reader = reader.option("basePath", self.folder.uri)
        paths = [f"{self.folder.uri}/{name}" for name in partition_dirs]
        with direct_listing(self.folder.spark):
            return reader.load(paths, **_READ_OPTIONS)

    def _values(self) -> list[str]:
        return [
            name.partition("=")[2] for name in self.folder.names(f"{self.partition}=*")
        ]

    def _values_shared_with(self, df: DataFrame, partition_expr: Column) -> list[str]:
        """Return the existing partitions that overlap `df`. Only these are scanned for duplicates."""
        existing_values = self._values()
        if not existing_values:
            return []
        incoming_values = df.select(partition_expr.cast("string")).distinct().collect()
        return sorted({row[0] for row in incoming_values}.intersection(existing_values))

    def _append(self, envelopes_df: DataFrame) -> None:
        output_df = envelopes_df.select(*self.schema.names)
        writer = output_df.write.partitionBy(self.partition).options(**_WRITE_OPTIONS)
        writer.json(self.folder.uri, mode="append")


class PullArchive(_Archive):
    """Archive of deduplicated feed records, partitioned by each pull's UTC run stamp."""

    partition = "run_stamp"
    schema = build_schema(
        pulled_at=UTC_TIME,
        record_ids=ArrayType(LONG),
        response=RESPONSE_SCHEMA,
        run_stamp=TEXT,
    )

    def add(self, feed: DataFrame) -> None:
        """Append the records that are not already archived."""
        with bounded_tasks(feed):
            self._append(self._envelopes_of(self._lacking(feed)))

    def run_stamps(self) -> list[str]:
        """Return the run stamps of the archived pulls, oldest first."""
        return self._values()

    def records(self, run_stamps: list[str] | None = None) -> DataFrame:
        """Read the raw feed records of the given pulls (default: all), with their `run_stamp`."""
        return self._unnest(self.envelopes(run_stamps))

    def stream(self, max_files: int = 10_000) -> DataFrame:
        """Read the feed records as a stream that picks up each pull as it is archived."""
        reader = self.folder.spark.readStream.schema(self.schema).options(
            **_READ_OPTIONS
        )
        return self._unnest(
            reader.option("maxFilesPerTrigger", max_files).json(self.folder.uri)
        )

    def _lacking(self, feed: DataFrame) -> DataFrame:
        """Return records not yet archived. For fully archived pulls, only bitmasks are shuffled."""
        pulls_df = feed.select("pulled_at").distinct()
        if not (
            run_stamps := self._values_shared_with(pulls_df, run_stamp("pulled_at"))
        ):
            return feed
        archived_masks_df = _build_id_bitmasks(self._ids(run_stamps), "held")
        masks_df = _build_id_bitmasks(feed, "offered").join(
            archived_masks_df, ["pulled_at", "block"], "left"
        )
        incomplete_blocks_df = masks_df.filter("((offered & ~held) = 0) IS NOT TRUE")
        pulls_df = prepare_lookup(
            incomplete_blocks_df.select(col("pulled_at").alias("open_pull")).distinct()
        )
        feed = feed.join(
            pulls_df, col("pulled_at").eqNullSafe(col("open_pull")), "left_semi"
        )
        if run_stamps := self._values_shared_with(pulls_df, run_stamp("open_pull")):
            return feed.join(
                self._ids(run_stamps), ["pulled_at", "record_id"], "left_anti"
            )
        return feed

    def _ids(self, run_stamps: list[str]) -> DataFrame:
        return self.envelopes(run_stamps).selectExpr(
            "pulled_at", "explode(record_ids) record_id"
        )

    @staticmethod
    def _envelopes_of(feed: DataFrame) -> DataFrame:
        """Repartition records by output file and group them into envelopes in a single shuffle."""
        # Each envelope covers a fixed range of record IDs, which caps its size for any pull.
        id_range = call_function("div", col("record_id"), lit(RECORDS_PER_ENVELOPE))
        indexed_df = cluster_by_series(feed).withColumn(
            "file_no", _file_index(id_range)
        )
        repartitioned_df = reorder_columns_for_shuffle(indexed_df).repartition(
            "pulled_at", "file_no"
        )
        record_with_id = struct("record_id", struct(*FIELDS).alias("record"))
        grouped_df = repartitioned_df.groupBy(
            id_range.alias("id_range"), "pulled_at", "file_no"
        ).agg(sort_array(collect_set(record_with_id)).alias("content"))
        return grouped_df.withColumns(
            {
                "record_ids": col("content.record_id"),
                "response": build_response_struct("content.record"),
                "run_stamp": run_stamp("pulled_at"),
            }
        )

    @staticmethod
    def _unnest(envelopes_df: DataFrame) -> DataFrame:
        records = posexplode(col("response.data").cast(RECORDS_TYPE)).alias(
            "position", "record"
        )
        exploded_df = envelopes_df.select("*", records)
        record_id = get("record_ids", "position").alias("record_id")
        return exploded_df.select("run_stamp", record_id, "pulled_at", "record.*")


class PageArchive(_Archive):
    """Archive of deduplicated API pages, partitioned by fetch date.

    Only the records are stored. The request echoed by the API includes the API key and is dropped.
    """

    partition = "fetch_date"
    schema = build_schema(
        fetch_id=LONG,
        page_id=LONG,
        fetched_at=UTC_TIME,
        page_offset=INT,
        response=RESPONSE_SCHEMA,
        fetch_date=TEXT,
    )

    def add(self, pages_df: DataFrame) -> None:
        """Append the parsed pages that are not already archived."""
        fetch_date = day_of("fetched_at")
        if existing_dates := self._values_shared_with(pages_df, fetch_date):
            pages_df = pages_df.join(
                self.envelopes(existing_dates), ["fetched_at", "page_id"], "left_anti"
            )
        envelopes_df = pages_df.withColumns(
            {"response": build_response_struct("records"), "fetch_date": fetch_date}
        )
        indexed_df = envelopes_df.withColumn("file_no", _file_index(col("page_id")))
        self._append(indexed_df.hint("rebalance", self.partition, "file_no"))


def _file_index(envelope_index: Column) -> Column:
    """Map consecutive envelopes to the same file, so write parallelism scales with partition size."""
    return floor(envelope_index / _ENVELOPES_PER_FILE)


def _build_id_bitmasks(records_df: DataFrame, mask_column: str) -> DataFrame:
    """Encode each pull's record IDs as one bitmask per block of 64 consecutive IDs."""
    blocks = records_df.groupBy("pulled_at", shiftright("record_id", 6).alias("block"))
    return blocks.agg(
        expr("bit_or(shiftleft(1L, int(record_id & 63)))").alias(mask_column)
    )
