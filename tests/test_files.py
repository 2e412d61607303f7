"""Tests for JSON envelopes, the pull archive, emission factor files and ordered exports."""

import gzip
import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gridcarbon.plans.recovery import replay_archive
from gridcarbon.schemas import API_PAGE, EMISSION_FACTOR, FEED_RECORD
from gridcarbon.session import create_local_df
from gridcarbon.sources import factors as factor_files
from gridcarbon.sources.archive import (
    RECORDS_PER_ENVELOPE,
    CorruptArchiveError,
    PullArchive,
)
from gridcarbon.sources.envelopes import (
    explode_envelope_records,
    parse_envelopes,
    read_envelope_files,
)
from gridcarbon.sources.ordered_export import read_ordered, write_ordered
from tests.support import (
    PULL_TIME,
    api_record,
    collect_as_dict,
    create_feed_df,
    create_df,
    make_reading,
    create_readings_df,
    record,
    rows_of,
)


def test_json_numbers_preserve_full_precision(spark):
    numbers = ["9999999999999.995", "0.004999999999999999999", "1.50", "1E400", "-0"]
    data = ", ".join(f'{{"value" : {number}}}' for number in numbers)
    body = f'{{"response": {{"data": [{data}]}}}}'
    pages_df = create_df(spark, API_PAGE, [{"page_id": 1, "body": body}])
    values = collect_as_dict(
        explode_envelope_records(pages_df, "page_id"), "record_no", "value"
    )
    assert values == dict(enumerate(numbers, 1))


def test_parsing_fuzzed_bodies_matches_strict_json_parser(spark):
    def parse_expected_values(body):
        try:
            data = json.loads(body, parse_float=str, parse_int=str)["response"]["data"]
            return (
                [row.get("value") for row in data] if isinstance(data, list) else None
            )
        except (ValueError, KeyError, TypeError, AttributeError):
            return None

    # Fuzz a synthetic body by applying one random edit per sample.
    data = [
        {"period": 'a"b', "value": 1.5, "extra": [{}]},
        {"value": "é", "respondent": ""},
    ]
    valid_body = json.dumps({"response": {"data": data}, "request": {}})
    rng = Random(1)
    bodies = []
    for _ in range(5000):
        position = rng.randrange(len(valid_body))
        replacement = rng.choice(["", *'{}[],:"\\\t x0.-'])
        bodies.append(
            valid_body[:position]
            + replacement
            + valid_body[position + rng.randrange(4) :]
        )

    pages_df = create_df(
        spark, API_PAGE, [{"page_id": n, "body": body} for n, body in enumerate(bodies)]
    )
    parsed = collect_as_dict(parse_envelopes(pages_df), "page_id", "records.value")
    assert parsed == dict(enumerate(map(parse_expected_values, bodies)))


@pytest.mark.parametrize("cut_at", [0, -1])
def test_truncated_envelope_is_flagged_or_raises_in_strict_mode(
    spark, tmp_path, cut_at
):
    envelope = {"response": {"total": 1, "data": [api_record(0)]}}
    (tmp_path / "compact.json").write_text(json.dumps(envelope))
    (tmp_path / "indented.json").write_text(json.dumps(envelope, indent=2))
    assert read_envelope_files(spark, str(tmp_path), strict=True).count() == 2

    # Add a deliberately truncated file.
    (tmp_path / "cut.json").write_text(json.dumps(envelope)[:cut_at])
    flags = rows_of(read_envelope_files(spark, str(tmp_path)), "is_broken", "type_name")
    assert flags == {(False, "Natural Gas"): 2, (True, None): 1}
    with pytest.raises(PySparkException, match=r"Broken envelope: .*cut\.json"):
        read_envelope_files(spark, str(tmp_path), strict=True).count()


def test_archive_limits_envelope_size_and_preserves_record_order(
    spark, folder, tmp_path
):
    values = [str(number) for number in range(2 * RECORDS_PER_ENVELOPE + 5)]
    PullArchive(folder).add(
        create_feed_df(spark, [record(0, value) for value in values])
    )

    files = tmp_path.glob("run_stamp=20240110T123000Z/*.json.gz")
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    envelopes = sorted(
        map(json.loads, lines), key=lambda envelope: envelope["record_ids"]
    )
    responses = [envelope["response"] for envelope in envelopes]
    assert all(
        response["total"] == len(response["data"]) <= RECORDS_PER_ENVELOPE
        for response in responses
    )
    assert [row for response in responses for row in response["data"]] == [
        api_record(0, v) for v in values
    ]


def test_rearchiving_appends_only_missing_records(spark, folder):
    same_second = PULL_TIME + timedelta(microseconds=1)
    records = [
        record(0, None),
        record(0, "", pulled_at=same_second),
        record(1, ' "é"\n'),
    ]
    archive = PullArchive(folder)
    feed_df = create_feed_df(spark, records)
    archive.add(create_feed_df(spark, records[:1]))
    archive.add(feed_df)
    archive.add(feed_df)
    assert rows_of(archive.records(), *FEED_RECORD.names) == rows_of(feed_df)


@pytest.mark.parametrize("kept_part", [0, 0.5, 0.99])
def test_replay_fails_on_truncated_archive_file(spark, warehouse, tmp_path, kept_part):
    warehouse.pull_archive.add(
        create_feed_df(spark, [record(hour, "1") for hour in range(50)])
    )
    # Simulate an interrupted transfer with a truncated copy that has no checksum file.
    (file,) = tmp_path.rglob("part-*.json.gz")
    content = file.read_bytes()
    file.with_name("part-cut.json.gz").write_bytes(
        content[: int(len(content) * kept_part)]
    )

    with pytest.raises((CorruptArchiveError, Py4JJavaError), match="part-cut"):
        replay_archive(warehouse.pull_archive, warehouse.readings, datetime(2030, 1, 1))
    assert warehouse.readings.read().isEmpty()


def test_factor_names_round_trip_through_csv(spark, tmp_path):
    names = [
        "Other",
        " padded ",
        'Oil, "heavy"',
        "",
        "two\nlines",
        "Déchets",
        "back\\slash",
        "#1",
    ]
    factors_df = create_local_df(
        spark, [(name, Decimal("0.000001")) for name in names], EMISSION_FACTOR
    )
    path = str(tmp_path / "factors")
    factor_files.write_factor_csv(factors_df, path)
    assert rows_of(factor_files.read_factor_csv(spark, path)) == rows_of(factors_df)


def test_non_numeric_factor_fails_read_and_validation(spark, tmp_path):
    (tmp_path / "good.csv").write_text("name,factor\r\nOther,0.15\r\n")
    (tmp_path / "wordy.csv").write_text("name,factor\nOther,tbd\n")
    files_df = factor_files.read_factor_files(spark, str(tmp_path))
    validated_df = factor_files.validate_factor_files(files_df)
    assert set(rows_of(validated_df, "file_name", "problem", "file_usable")) == {
        ("good.csv", None, True),
        ("wordy.csv", "bad_factor", False),
    }
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        factor_files.read_factor_csv(spark, str(tmp_path / "wordy.csv")).collect()


def test_multi_file_export_reads_back_in_key_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = tmp_path / "export"
    write_ordered(
        create_readings_df(session, [make_reading(n, n) for n in range(200, 0, -1)]),
        str(path),
    )

    files = sorted(path.glob("part-*"))
    assert len(files) > 1
    values_in_file_order = [
        value for file in files for value in pq.read_table(file)["value"].to_pylist()
    ]
    assert values_in_file_order == list(range(1, 201))
    values_by_row_no = collect_as_dict(
        read_ordered(spark, str(path)), "row_no", "value"
    )
    assert values_by_row_no == dict(enumerate(values_in_file_order, 1))
