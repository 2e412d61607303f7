"""Tests for paginated API downloads, using a fake source and a dummy API key."""

import json
from dataclasses import dataclass
from datetime import timedelta
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.sql.functions import array_repeat, col, lit, when

from gridcarbon.operators.paging import resolve_fetches
from gridcarbon.sources import api
from gridcarbon.sources.api import DownloadConfig, HttpPageFetcher, PageRequest
from tests.support import START_TIME, api_record, at

API_KEY = "made-up-key"


@dataclass(frozen=True)
class FakeSource:
    fuels: int
    fails_at_offset: int | None = None
    lost_records: int = 0

    def __call__(self, request):
        if request.offset == self.fails_at_offset:
            return 503, None
        window = request.first_hour, request.last_hour
        first, last = ((hour - START_TIME) // timedelta(hours=1) for hour in window)
        records = [
            api_record(hour, fueltype=f"F{fuel}")
            for hour in range(first, last + 1)
            for fuel in range(self.fuels)
        ]
        page = records[request.offset : request.offset + request.length]
        total = len(records) + self.lost_records
        return 200, json.dumps({"response": {"total": total, "data": page}})


@pytest.mark.parametrize(
    ("records", "requests"), [(0, 1), (4999, 1), (5000, 2), (5001, 2)]
)
def test_pagination_stops_at_first_partial_page(spark, records, requests):
    pages_df = DownloadConfig(FakeSource(records)).pages(spark, START_TIME, START_TIME)
    assert pages_df.count() == requests
    assert api.scan_pages(pages_df).records().count() == records


def test_long_fetch_resolves_to_few_page_ranges(spark):
    is_last = col("id") == 99_999
    pages_df = spark.range(100_000).select(
        lit(1).alias("fetch_id"),
        (col("id") * 20).alias("page_offset"),
        lit(20).alias("page_length"),
        lit(200).alias("http_status"),
        array_repeat(lit(0), when(is_last, 3).otherwise(20)).alias("records"),
    )
    fetch = resolve_fetches(pages_df).first()
    assert (fetch.outcome, fetch.record_count, len(fetch.legs)) == (
        "complete",
        99_999 * 20 + 3,
        3,
    )


def test_request_includes_time_window_and_sorts_by_all_key_columns(monkeypatch):
    def echo_query_params(url, timeout):
        response = BytesIO(json.dumps(parse_qs(urlparse(url).query)).encode())
        response.status = 200 if timeout == 60 else 408
        return response

    monkeypatch.setattr(api, "urlopen", echo_query_params)
    status, body = HttpPageFetcher(API_KEY)(PageRequest(at(0), at(23), 5000, 5000))
    params = {name: value for name, (value,) in json.loads(body).items()}
    assert status == 200
    assert (params["start"], params["end"]) == ("2024-01-01T00", "2024-01-01T23")
    assert (params["offset"], params["length"]) == ("5000", "5000")
    assert [params[f"sort[{n}][column]"] for n in range(3)] == [
        "period",
        "respondent",
        "fueltype",
    ]
    assert params["api_key"] == "<api key>"


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError(API_KEY, 403, API_KEY, {}, None), 403), (URLError(API_KEY), None)],
)
def test_api_key_is_not_leaked_in_errors(monkeypatch, error, status):
    def failing_urlopen(*_, **__):
        raise error

    monkeypatch.setattr(api, "urlopen", failing_urlopen)
    fetcher = HttpPageFetcher(API_KEY)
    assert fetcher(PageRequest(START_TIME, START_TIME, 0, 1)) == (status, None)
    assert API_KEY not in repr(DownloadConfig(fetcher))
