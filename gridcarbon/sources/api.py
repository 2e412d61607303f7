"""Fetch the paginated generation API on the executors into a table of pages.

All downstream steps read that table, so recorded and live pages are interchangeable.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from http.client import HTTPException
from itertools import count
from json import loads
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.pandas.types import to_arrow_schema

from gridcarbon.functions.time import utc_literal, utc_now
from gridcarbon.operators.paging import (
    COMPLETE,
    resolve_fetches,
    page_records,
    select_fetched_pages,
)
from gridcarbon.schemas import API_PAGE, FIELDS, KEY_COLUMNS
from gridcarbon.scratch import materialize
from gridcarbon.sources.envelopes import parse_envelopes

# The public EIA-930 endpoint for hourly generation by fuel, and its maximum page size.
HOURLY_GENERATION_URL = "https://api.eia.gov/v2/electricity/rto/fuel-type-data/data/"
PAGE_LENGTH = 5000

_log = logging.getLogger(__name__)


class IncompletePullError(RuntimeError):
    """Raised when the requested time window could not be fully downloaded."""


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of records from `first_hour` to `last_hour`, inclusive."""

    first_hour: datetime
    last_hour: datetime
    offset: int
    length: int


class PageFetcher(Protocol):
    """Callable that returns a page's HTTP status and body, both None if there is no response."""

    def __call__(self, request: PageRequest) -> tuple[int | None, str | None]: ...


@dataclass(frozen=True)
class HttpPageFetcher:
    """Fetches pages over HTTPS without retries. Keeps the API key out of bodies, errors and repr."""

    api_key: str = field(repr=False)
    url: str = HOURLY_GENERATION_URL
    timeout_seconds: float = 60

    def __call__(self, request: PageRequest) -> tuple[int | None, str | None]:
        request_url = f"{self.url}?{urlencode(self._parameters(request))}"
        try:
            with urlopen(request_url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode().replace(
                    self.api_key, "<api key>"
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None

    def _parameters(self, request: PageRequest) -> list[tuple[str, object]]:
        window = [("start", request.first_hour), ("end", request.last_hour)]
        parameters = [(name, hour.isoformat(timespec="hours")) for name, hour in window]
        parameters += [
            ("frequency", "hourly"),
            ("data[0]", "value"),
            ("api_key", self.api_key),
        ]
        # Sort by the full key: with ties, offset pagination can duplicate or skip records.
        for index, name in enumerate(KEY_COLUMNS):
            parameters += [
                (f"sort[{index}][column]", name),
                (f"sort[{index}][direction]", "asc"),
            ]
        return [*parameters, ("offset", request.offset), ("length", request.length)]


@dataclass(frozen=True)
class DownloadConfig:
    """Download settings for a time window. Each time slice is one fetch, paginated by one task."""

    fetcher: PageFetcher
    slice_hours: int = 24
    page_length: int = PAGE_LENGTH
    max_connections: int = 4

    def __post_init__(self) -> None:
        if min(self.slice_hours, self.page_length, self.max_connections) < 1:
            raise ValueError(
                "Slice length, page length and connections must be positive"
            )

    def pages(
        self, spark: SparkSession, first_hour: datetime, last_hour: datetime
    ) -> DataFrame:
        """Download the window once, materialize it to shared storage and return its pages."""
        num_slices = (last_hour - first_hour) // timedelta(hours=self.slice_hours) + 1
        arrow_schema = to_arrow_schema(API_PAGE)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for fetch_id in batch["id"].to_pylist():
                    for page in self._slice_pages(fetch_id, first_hour, last_hour):
                        yield pa.RecordBatch.from_pylist([page], arrow_schema)

        fetch_ids_df = spark.range(0, num_slices, numPartitions=self.max_connections)
        return materialize(fetch_ids_df.mapInArrow(fetch_partition, API_PAGE))

    def _slice_pages(
        self, fetch_id: int, first: datetime, last: datetime
    ) -> Iterator[dict]:
        start = first + timedelta(hours=fetch_id * self.slice_hours)
        end = min(start + timedelta(hours=self.slice_hours - 1), last)
        for offset in count(0, self.page_length):
            status, body = self.fetcher(
                PageRequest(start, end, offset, self.page_length)
            )
            yield {
                "page_id": (fetch_id << 32) + offset,
                "fetch_id": fetch_id,
                "fetched_at": utc_now(),
                "page_offset": offset,
                "page_length": self.page_length,
                "http_status": status,
                "body": body,
            }
            if status != 200 or _count_records(body) < self.page_length:
                return


@dataclass(frozen=True)
class PageScan:
    """The outcome of each fetch, and the parsed pages read by the completed fetches."""

    fetches: DataFrame
    pages: DataFrame

    def records(self) -> DataFrame:
        return page_records(self.pages)

    def aborted(self) -> DataFrame:
        return self.fetches.where(col("outcome") != COMPLETE)

    def report_aborted(self) -> dict[str, int]:
        """Log and return the number of aborted fetches by reason."""
        abort_counts = dict(self.aborted().groupBy("outcome").count().collect())
        if abort_counts:
            _log.warning("Aborted fetches: %s", abort_counts)
        return abort_counts


def scan_pages(pages: DataFrame) -> PageScan:
    """Parse recorded or downloaded pages once and resolve the pagination of each fetch."""
    parsed_df = materialize(parse_envelopes(pages))
    fetches_df = materialize(resolve_fetches(parsed_df))
    return PageScan(
        fetches_df.drop("legs"), select_fetched_pages(parsed_df, fetches_df)
    )


def to_feed_records(scan: PageScan, pulled_at: datetime) -> DataFrame:
    """Convert a download to one pull of feed records. Raise IncompletePullError if incomplete."""
    if abort_counts := scan.report_aborted():
        raise IncompletePullError(f"Fetches were aborted: {abort_counts}")
    totals_df = scan.pages.groupBy("fetch_id").agg(
        F.max("declared_total").alias("declared")
    )
    mismatched_df = scan.fetches.join(totals_df, "fetch_id").where(
        "record_count != declared"
    )
    if fetch := mismatched_df.first():
        raise IncompletePullError(
            f"Fetch {fetch.fetch_id} brought {fetch.record_count} of {fetch.declared} records"
        )
    record_id = shiftleft("fetch_id", 32) + col("record_no")
    return scan.records().select(
        record_id.alias("record_id"), utc_literal(pulled_at).alias("pulled_at"), *FIELDS
    )


def _count_records(body: str | None) -> int:
    try:
        return len(loads(body)["response"]["data"])
    except (ValueError, KeyError, TypeError):
        return 0
