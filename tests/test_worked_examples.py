"""Test each query against hand-computed results on small datasets covering ties, nulls and boundary values."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gridcarbon.cli import available_queries
from gridcarbon.schemas import FACTOR_COLUMN, READING
from tests.support import (
    PULL_TIME,
    START_TIME,
    api_record,
    at,
    make_reading,
    record,
    write_tables,
)

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2024, 1, day) for day in range(1, 5))
ONE_MICROSECOND = timedelta(microseconds=1)
GRID, NAME = "ISNE", "New England"
FACTORS = [
    {"fuel_type_name": name, FACTOR_COLUMN: Decimal(factor)}
    for name, factor in {"Coal": "1", "Wind": "0", "Other": "0.5"}.items()
]
EXAMPLES = {}


def register_example(
    query_name, expected, raw=(), feed=(), columns=None, **extra_tables
):
    """Register the input tables and expected rows for a query.

    Rows in `raw` and `feed` default to sequential IDs starting at 1. If given, `columns` is a
    space-separated list of the columns to compare.
    """
    tables = {
        "generation_raw": [{"id": n, **row} for n, row in enumerate(raw, 1)],
        "generation_feed": [{"record_id": n, **row} for n, row in enumerate(feed, 1)],
        "emission_factors": FACTORS,
    }
    EXAMPLES[query_name] = (tables | extra_tables, columns, expected)


def coal(hour, value, **overrides):
    return make_reading(hour, value, "C", **{"type_name": "Coal", **overrides})


def make_wind_reading(hour, value, **overrides):
    return make_reading(hour, value, "W", type_name="Wind", **overrides)


def make_intensity_readings(coal_pct_by_hour):
    """Build coal and wind readings totalling 100 MW per hour, so intensity is the coal percentage / 100."""
    pairs = (
        (coal(hour, share), make_wind_reading(hour, 100 - share))
        for hour, share in coal_pct_by_hour.items()
    )
    return [row for pair in pairs for row in pair]


def march_hour_offset(day, hour=0):
    return (datetime(2024, 3, day, hour) - START_TIME) / timedelta(hours=1)


def pull_time_at(hour_offset):
    return PULL_TIME + timedelta(hours=hour_offset)


def make_charge_session(
    session_id, start_hour, end_hour=None, energy_kwh=None, max_kw=None, respondent=GRID
):
    return {
        "session_id": session_id,
        "respondent": respondent,
        "plugged_at": at(start_hour),
        "unplugged_at": None if end_hour is None else at(end_hour),
        "energy_kwh": None if energy_kwh is None else Decimal(energy_kwh),
        "max_kw": None if max_kw is None else Decimal(max_kw),
    }


def page(fetch_id, total, hours=(0,), status=200):
    records = json.dumps(list(map(api_record, hours)))
    body = f'{{"response": {{"total": {total}, "data": {records}}}}}'
    return {
        "page_id": fetch_id,
        "fetch_id": fetch_id,
        "http_status": status,
        "body": body,
    }


def update(revision_id, fuel_name, hour, factor):
    values = revision_id, fuel_name, at(hour), Decimal(factor)
    return dict(
        zip(
            ("revision_id", "fuel_type_name", "valid_from", FACTOR_COLUMN),
            values,
            strict=True,
        )
    )


def files(**csv_bodies):
    return [
        {"file_name": name, "csv_text": f"name,factor\n{body}"}
        for name, body in csv_bodies.items()
    ]


register_example(
    "intensity_at_plug_in",
    raw=[*make_intensity_readings({0: 10, 1: 20}), coal(2, -5)],
    charge_sessions=[
        *(
            make_charge_session(n, start)
            for n, start in enumerate([0.99, 1, 1.99, 25, 25.01])
        ),
        make_charge_session(1, 1),
        make_charge_session(5, 9, respondent=None),
        make_charge_session(6, 9, respondent="isne"),
    ],
    expected=[
        *((n, None, None, None) for n in (0, 5, 6)),
        *((n, at(0), 0.1, False) for n in (1, 2)),
        (3, at(1), 0.2, False),
        (4, at(1), 0.2, True),
    ],
)
register_example(
    "charging_footprint",
    raw=make_intensity_readings({0: 10, 1: 20, 3: 40}),
    charge_sessions=[
        *[make_charge_session(1, 0.5, 3.5, 30)] * 2,
        make_charge_session(2, 2, 3, 7),
        make_charge_session(3, 0, 1, 0),
        *(
            make_charge_session(4, 1, 1, 5),
            make_charge_session(5, 1, None, 5),
            make_charge_session(6, 0, 1, -1),
            make_charge_session(7, 0, 1),
        ),
    ],
    expected=[(1, 3, 20, 4.5), (2, 0, 0, None), (3, 1, 0, 0)],
)
register_example(
    "clean_charging_savings",
    raw=make_intensity_readings({0: 50, 1: 10, 2: 30, 3: 10}),
    charge_sessions=[
        *[make_charge_session(1, 0.5, 3.5, 18, 10)] * 2,
        make_charge_session(2, 0, 2, 99, 10),
        *(
            make_charge_session(3, 4, 5, 1, 10),
            make_charge_session(4, 0, 2, 1, 0),
            make_charge_session(5, 0, 2, 0, 10),
            make_charge_session(6, 0, 2, 1),
        ),
    ],
    expected=[(1, 18, 2.5 + 1 + 0.9, 1 + 0.5 + 0.9), (2, 20, 6, 6)],
)
register_example(
    "factor_restatement",
    raw=[coal(0, 1), coal(1, 1), coal(2, 1), make_reading(0, 1), make_reading(1, 1)],
    factor_history=[
        *(
            update(2, "Coal", 1, "3"),
            update(1, "Coal", 1, "2"),
            update(3, "Coal", 2, "1"),
        ),
        *(update(4, "Other", 0.5, "0.25"), update(5, "Coal", 99, "9")),
    ],
    expected=[(DAY_1, GRID, 4000, 5750, 1.15, 2)],
)
register_example(
    "factor_edition_comparison",
    raw=[
        coal(0, 3),
        make_wind_reading(0, 1),
        make_reading(0, -4, type_name="Other"),
        coal(0, 2, respondent="B"),
    ],
    factor_files=files(
        good="Coal,2\nOther,1", partial="Coal,2", twice="Other,1\nOther,1"
    ),
    expected=[("good", GRID, 1, 3000, None), ("good", "B", 0, 4000, 2)],
)
register_example(
    "strict_emissions_by_region_hour",
    raw=[
        coal(0, 3),
        coal(24, -1),
        coal(1, 1),
        make_reading(1, 1),
        coal(25, 1, type_name="coal"),
    ],
    expected=[(NAME, 0, 2, 0, None, 2), (NAME, 1, 3, 2, "Natural Gas", None)],
)
register_example(
    "hour_of_day_profile",
    raw=[
        coal(0, 1),
        make_wind_reading(24, 2, respondent_name="x"),
        coal(24, 1),
        coal(23, 1),
        make_wind_reading(47, -1),
    ],
    expected=[(GRID, 0, 2, 2000, 4, 0.5), (GRID, 23, 2, 1000, 0, None)],
)
register_example(
    "local_time_profile",
    raw=[
        *(coal(0, 1, period=datetime(2023, 11, 5, hour)) for hour in (5, 6)),
        *(
            coal(march_hour_offset(day, hour), 1)
            for day, hour in ((9, 4), (9, 5), (10, 7))
        ),
    ],
    columns="is_weekend local_hour hours",
    expected=[(True, 1, 2), (False, 23, 1), (True, 0, 1), (True, 3, 1)],
)
register_example(
    "respondent_scope",
    raw=[
        coal(0, 1, respondent="NGL00X"),
        make_wind_reading(0, 3, respondent="CVN00"),
        coal(0, 9, respondent="cvn00"),
    ],
    expected=[(at(0), 2, 1000, 4, 0.25)],
)
register_example(
    "rolling_intensity",
    raw=[coal(0, 1), make_wind_reading(23, 1), make_wind_reading(24, -1), coal(168, 2)],
    expected=[
        (GRID, at(0), 1, 1, 1, 1),
        (GRID, at(23), 2, 0.5, 2, 0.5),
        (GRID, at(24), 2, None, 3, 1),
        (GRID, at(168), 1, 1, 3, 1),
    ],
)
register_example(
    "emissions_subtotals",
    raw=[coal(0, 1), make_wind_reading(743, 3, respondent="B")],
    columns="level month respondent fuel_type readings carbon_intensity_g_per_kwh",
    expected=[
        ("month_respondent_fuel", DAY_1, GRID, "C", 1, 1),
        ("month_respondent_fuel", DAY_1, "B", "W", 1, 0),
        ("month_respondent", DAY_1, GRID, None, 1, 1),
        ("month_respondent", DAY_1, "B", None, 1, 0),
        ("month_fuel", DAY_1, None, "C", 1, 1),
        ("month_fuel", DAY_1, None, "W", 1, 0),
        ("month", DAY_1, None, None, 2, 0.25),
        ("all", None, None, None, 2, 0.25),
    ],
)
register_example(
    "cleanest_hours",
    raw=[
        *make_intensity_readings({0: 20, 1: 10, 2: 20, 3: -10, 24: 90}),
        make_wind_reading(4, 0),
    ],
    columns="day clean_rank period_utc",
    expected=[
        (DAY_1, 1, at(3)),
        (DAY_1, 2, at(1)),
        (DAY_1, 3, at(0)),
        (DAY_2, 1, at(24)),
    ],
)
register_example(
    "cleanest_window",
    raw=make_intensity_readings(
        {0: 0, 1: 0, 2: 0, 4: 0, 21: 90, 22: 10, 23: 20, 24: 30, 25: 40, 26: 10}
    ),
    expected=[(GRID, DAY_1, at(22), 0.25)],
)
register_example(
    "daily_respondent_ranking",
    raw=[
        *(
            make_wind_reading(0, 1, respondent="A"),
            make_wind_reading(0, 2, respondent="B"),
        ),
        *(coal(0, 1, respondent="C"), coal(0, 0, respondent="D")),
    ],
    expected=[
        *((DAY_1, code, 0, 1, 3, 0.25) for code in "AB"),
        (DAY_1, "C", 1, 3, 3, 0.25),
    ],
)
register_example(
    "gap_filled_intensity",
    raw=[*make_intensity_readings({0: 0, 7: 70, 15: 10}), coal(3, -1)],
    expected=[
        *((GRID, at(h), h / 10, 0 < h < 7) for h in range(8)),
        (GRID, at(15), 0.1, False),
    ],
)
register_example(
    "fuel_share_trend",
    raw=[coal(0, 1), make_wind_reading(0, 3), make_wind_reading(24, 5), coal(72, 2)],
    expected=[
        (DAY_1, GRID, "C", 0.25, 1, None, None, None),
        (DAY_1, GRID, "W", 0.75, 0, None, None, None),
        (DAY_2, GRID, "W", 1, None, DAY_1, 0.25, None),
        (DAY_4, GRID, "C", 1, 1, DAY_1, 0.75, 0),
    ],
)
register_example(
    "intensity_change_by_fuel",
    raw=make_intensity_readings({0: 20, 24: 60, 72: 10}),
    expected=[(DAY_2, GRID, "C", 0.4, 0.24, 0.4), (DAY_2, GRID, "W", -0.4, 0.16, 0.4)],
)
register_example(
    "leading_fuel_spells",
    raw=[
        *make_intensity_readings({70: 60, 71: 50, 72: 70, 73: 10, 75: 10, 77: 10}),
        make_wind_reading(76, 0),
    ],
    expected=[
        (GRID, at(70), at(72), "C", 3, 180),
        *((GRID, at(hour), at(hour), "W", 1, 90) for hour in (73, 75, 77)),
    ],
)
register_example(
    "fuel_pair_correlation",
    raw=[
        *(coal(h * 200, 10**6 + h) for h in range(25)),
        *(make_wind_reading(h * 200, -3 * h) for h in range(24)),
        *(make_reading(h * 200, "0.1", "N") for h in range(1, 25)),
    ],
    expected=[(GRID, "C", "W", 24, -1), (GRID, "C", "N", 24, None)],
)
register_example(
    "series_gaps",
    raw=[
        coal(0, 0),
        coal(1, -1),
        coal(3, 1),
        coal(4.5, 1),
        coal(1004.5, 1),
        make_wind_reading(2, 1),
    ],
    expected=[(GRID, "C", at(2), at(2), 1), (GRID, "C", at(5.5), at(1003.5), 999)],
)
register_example(
    "daily_coverage",
    raw=[
        coal(20, 1),
        coal(23, 1),
        make_reading(23, 1),
        make_wind_reading(71, 1),
        make_wind_reading(75, 1),
    ],
    columns="day readings hours_reported expected coverage",
    expected=[
        (DAY_1, 3, 2, 5, 0.6),
        (DAY_2, 0, 0, 0, None),
        (DAY_3, 1, 1, 1, 1),
        (DAY_4, 1, 1, 4, 0.25),
    ],
)
register_example(
    "late_arrival_profile",
    raw=[
        *(
            coal(hour, 1, created_at=at(hour + delay))
            for hour, delay in enumerate([-2, 4, 24, 44])
        ),
        *(
            make_wind_reading(0, 1, created_at=None, respondent=code)
            for code in (GRID, "B")
        ),
    ],
    expected=[(GRID, 5, 1, 1, 14, 41, 44), ("B", 1, 1, 0, None, None, None)],
)
register_example(
    "generation_spikes",
    raw=[
        *(coal(hour, value) for hour, value in enumerate(["-50.01", 50, *[10] * 38])),
        *(
            make_wind_reading(hour, value)
            for hour, value in enumerate([999, *[1] * 22])
        ),
        *(make_reading(hour, value) for hour, value in enumerate([999, *[0] * 39])),
    ],
    expected=[(1, at(0), GRID, "C", -50.01, "MW", 10)],
)
register_example(
    "stuck_value_runs",
    raw=[
        *(coal(h, 7) for h in [*range(69, 75), *range(76, 81)]),
        *(make_wind_reading(h, 0) for h in range(9)),
    ],
    expected=[(GRID, "C", at(69), at(74), 6, 7)],
)
register_example(
    "misspelt_fuel_names",
    raw=[coal(0, 2, type_name=" coal"), coal(1, 2), coal(2, 2, type_name="Cole")],
    expected=[(" coal", "Coal", 1, 1000, 2000)],
)
register_example(
    "intensity_clipped_bounds",
    raw=[
        *make_intensity_readings(dict(enumerate([100, 20, *[9, 11] * 20]))),
        coal(0, 1, respondent="B"),
    ],
    expected=[(GRID, 42, 40, 0.1, 0.07, 0.13), ("B", 1, 1, 1, 1, 1)],
)
register_example(
    "respondent_alias_groups",
    raw=[
        coal(hour, 1, respondent=code, respondent_name=name)
        for hour, (code, name) in enumerate(["ax", "bx", "by", "Zy", "cX"])
    ],
    expected=[*((code, "Z", 3, 2, 4) for code in "abZ"), ("c", "c", 1, 1, 1)],
)
register_example(
    "revision_history",
    feed=[
        record(0, value, pull_number)
        for value, pull_number in [
            ("1", 3),
            ("9", 0),
            ("1", 0),
            ("1.004", 1),
            ("2", 2),
            ("x", 4),
        ]
    ],
    columns="version_no value valid_from valid_to pulls",
    expected=[
        (1, 1, pull_time_at(0), pull_time_at(2), 2),
        (2, 2, pull_time_at(2), pull_time_at(3), 1),
        (3, 1, pull_time_at(3), None, 1),
    ],
)
register_example(
    "pull_change_counts",
    raw=[make_reading(0, 1), make_reading(1, 1)],
    feed=[
        record(1, "2", 1),
        record(0, "9"),
        record(0, "1"),
        record(1, "2"),
        record(2, "1"),
    ],
    expected=[
        (pull_time_at(0), GRID, 1, 1, 1, at(1)),
        (pull_time_at(1), GRID, 0, 0, 1, None),
    ],
)
register_example(
    "paging_audit",
    api_pages=[
        *(
            page(*page_args)
            for page_args in enumerate(
                ["1", "1.0", "1e0", '"01"', '"1.0"', "1.5", "-1"]
            )
        ),
        *(page(7, 2, hours=(0, 0)), page(8, 1, status=500)),
    ],
    columns="fetch_id declared_total verdict",
    expected=[
        *((n, 1, "complete") for n in range(4)),
        *((4, None, "mismatch"), (5, None, "mismatch"), (6, -1, "mismatch")),
        *((7, 2, "repeats"), (8, None, "failed")),
    ],
)

EXPORT_ROWS = [
    *[coal(0, 1, id=1)] * 2,
    coal(0, 2, id=1, type_name=None),
    coal(1, 1, type_name="coal", value_units=""),
    *[{}] * 2,
]
register_example(
    "check_not_null",
    generation_export=EXPORT_ROWS,
    expected=[
        (name, 6, 3 if name in ("id", "type_name") else 2, False)
        for name in READING.names
    ],
)
register_example("check_unique", generation_export=EXPORT_ROWS, expected=[(1, 3, 2)])
register_example(
    "check_unique_combination",
    generation_export=EXPORT_ROWS,
    expected=[(at(0), GRID, "C", 3, 2), (None, None, None, 2, 0)],
)
register_example(
    "check_accepted_fuels",
    generation_export=EXPORT_ROWS,
    expected=[(1, at(0), GRID, "C", None, 2), (None, at(1), GRID, "C", "coal", 1)],
)
register_example(
    "quality_report",
    generation_export=EXPORT_ROWS,
    columns="model failures status",
    expected=[
        *[("source", 2, "fail")] * 2,
        *[("factors", 0, "pass")] * 3,
        *[("staged", 1, "fail")] * 3,
        *[("staged", 0, "pass")] * 4,
        *[("with_emissions", 1, "fail")] * 3,
        *[("with_emissions", 0, "pass")] * 5,
    ],
)
register_example(
    "snapshot_diff",
    generation_export=EXPORT_ROWS,
    raw=[coal(0, 1, id=99, created_at=None), coal(1, 1)],
    columns="side type_name",
    expected=[
        ("before", "Coal"),
        ("before", "coal"),
        *[("before", None)] * 3,
        ("after", "Coal"),
    ],
)
register_example(
    "check_load_constraints",
    feed=[
        record(0, "9999999999999.994", fueltype="😀" * 10, respondent=""),
        record(0, "9999999999999.995", fueltype="x" * 11),
        *[record(0, "1,000", period="2023-02-29T00", type_name=None, record_id=3)] * 2,
    ],
    columns="record_id column_name reason",
    expected=[
        *((2, "value", "out_of_range"), (2, "fueltype", "too_long")),
        *(
            (3, "value", "bad_number"),
            (3, "period", "bad_period"),
            (3, "type_name", "missing"),
        ),
    ],
)
register_example(
    "check_freshness",
    raw=[
        coal(0, 1, respondent="A", created_at=datetime(2024, 3, 14, 12, 30)),
        coal(
            1,
            1,
            respondent="B",
            created_at=datetime(2024, 3, 14, 12, 30) - ONE_MICROSECOND,
        ),
        coal(2, 1, respondent="C", created_at=None),
    ],
    columns="respondent newest_period age_hours is_stale",
    expected=[
        *(("A", at(0), 24, False), ("B", at(1), 24, True)),
        *(("C", at(2), None, True), (None, at(2), 24, False)),
    ],
)
register_example(
    "check_bounds",
    raw=[
        *make_intensity_readings({0: 0, 1: 100, 2: -1, 3: 101}),
        coal(4, 1),
        make_wind_reading(4, -1),
    ],
    expected=[
        (at(2), GRID, NAME, 100, -0.01, "low"),
        (at(3), GRID, NAME, 100, 1.01, "high"),
    ],
)
register_example(
    "check_imputed_factors",
    raw=[
        make_reading(0, 3),
        make_reading(0, -1, respondent="B"),
        make_reading(1, 6, type_name="Other"),
    ],
    expected=[("Natural Gas", 2, 2, 2, 1000, 0.25)],
)
register_example(
    "check_marts_agree",
    raw=[
        coal(0, 2),
        make_wind_reading(0, 0, respondent_name="x"),
        coal(1, 1),
        make_wind_reading(1, 1),
    ],
    expected=[(at(0), GRID, "x", 2, 0, 2, 0, 2000)],
)
register_example(
    "solar_hours_preview",
    raw=[
        *(
            make_reading(day * 24 + h, 0, type_name="Solar")
            for day in range(11)
            for h in (16, 17, 23)
        ),
        make_reading(18, 1, type_name="Solar "),
    ],
    columns="period match_count remaining",
    expected=[(at(day * 24 + hour), 22, 2) for day in range(10) for hour in (17, 23)],
)
register_example(
    "ingest_metrics",
    feed=[
        *(record(h, "1") for h in (228, 228, 229, 228 - 1440, 227 - 1440)),
        record(0, "x"),
    ],
    expected=[
        (
            PULL_TIME,
            "2023-11-11T12:00:00+00:00",
            "2024-01-10T12:00:00+00:00",
            6,
            1,
            2,
            4,
        )
    ],
)
register_example(
    "keyed_upsert_changes",
    raw=[make_reading(0, 1), make_reading(1, 1), make_reading(9, 1)],
    feed=[
        record(0, "5"),
        record(0, "1.004"),
        record(1, "1", value_units="mw"),
        record(2, "3"),
    ],
    columns="period action stored_id old_value new_value record_id",
    expected=[
        (at(0), "same", 1, 1, 1, 2),
        (at(1), "update", 2, 1, 1, 3),
        (at(2), "insert", None, None, 3, 4),
    ],
)
register_example(
    "incremental_mart_refresh",
    raw=[make_reading(0, 2), make_reading(24, 2), make_reading(48, 2)],
    feed=[record(0, "2", respondent_name="x"), record(24, "0"), record(48, "2")],
    expected=[
        (at(0), GRID, NAME, "removed", 2, None, 0.5, None),
        (at(0), GRID, "x", "added", None, 2, None, 0.5),
        (at(24), GRID, NAME, "changed", 2, 0, 0.5, None),
    ],
)


def normalize_rows(rows):
    def normalize_value(value):
        return round(value, 6) + 0.0 if type(value) in (int, float) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected examples to a thread pool and yield their futures, keyed by query name.

    The examples run concurrently because small Spark jobs spend most of their time waiting.
    """
    queries = available_queries()

    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        result_df = queries[name](spark, write_tables(data_dir, tables))
        return result_df.select(*(columns or "*").split()).collect()

    selected_items = [
        item for item in request.session.items if item.function is test_worked_example
    ]
    with ThreadPoolExecutor(5) as pool:
        query_names = [item.callspec.params["name"] for item in selected_items]
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(EXAMPLES[name][2])
