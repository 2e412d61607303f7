"""Edge-case input tables. All data, including the malformed text, is synthetic.

Beyond typical dirty data, they cover off-hour periods, multi-year gaps, a daylight saving
transition, ties, extreme values, strings that sort differently in UTF-8 and UTF-16, and mixed
page sizes.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from gridcarbon.schemas import FACTOR_COLUMN, FIELDS

FIRST_HOUR = datetime(2024, 2, 26)
NUM_HOURS = 19 * 24
FACTORS = {
    "Coal": "0.9",
    "Solar": "0.04",
    "Battery": "0",
    "Other": "0.2",
    ' "Odd", ': "9.5",
    "": "1",
}
FUELS = {
    "C": "Coal",
    "c": "coal",
    "S": "Solar",
    "B": "Battery",
    "": "",
    "￮": ' "Odd", ',
    "\U0001f525": "Tide",
}
RESPONDENT_CODES = ["NGL00X", "CVN00", "ngl00x", "NGL00X ", "", "￮", "\U0001f600"]
VALID_NUMBERS = [
    "12.345",
    "-12.345",
    " 7 ",
    "+.5",
    "5.",
    "45E-1",
    "0e99",
    "1e-999999999",
    "-0",
]
INVALID_FIELDS = {
    "value": [
        "",
        "NaN",
        "Infinity",
        "1,5",
        "1e13",
        "9999999999999.995",
        "\t1",
        "1\n",
        "٣",
        "1d",
    ],
    "period": [
        "2023-02-29T01",
        "2024-03-01T24",
        "2024-3-01T01",
        "2024-03-01T01:00",
        "0000-01-01T00",
    ],
    "fueltype": ["x" * 11],
    "respondent": ["x" * 51],
    "respondent_name": ["é" * 256],
    "type_name": ["x" * 256],
    "value_units": ["x" * 51],
}
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"response": {"data": [{"period": "2024',
    '{"response": {"data": []}} trailing',
    '{"response": {"data": []}}]',
    '[{"response": {"data": []}}]',
    "{'response': {'data': []}}",
    '{"response": {"data": [{}, null]}}',
    '{"response": {"data": [{}, 5]}}',
    '{"response": {"data": {}}}',
    '{"response": {"total": 0}}',
]


def generate_edge_case_tables(seed=1):
    rng = Random(seed)
    readings = _generate_readings(rng)
    return {
        "generation_raw": readings,
        "generation_export": _generate_export_rows(rng, readings),
        "generation_feed": _generate_feed_records(rng),
        "api_pages": _generate_api_pages(rng),
        "charge_sessions": _generate_charge_sessions(rng),
        "emission_factors": [
            _make_factor_row(name, factor) for name, factor in FACTORS.items()
        ],
        "factor_history": _generate_factor_history(rng),
        "factor_files": _generate_factor_files(),
    }


def _hour_at(offset_hours):
    return FIRST_HOUR + timedelta(hours=offset_hours)


def _make_factor_row(name, factor):
    return {"fuel_type_name": name, FACTOR_COLUMN: Decimal(factor)}


def _generate_readings(rng):
    rows = {}

    def add_reading(code, period, fuel, value, name=None):
        delay = rng.choice(
            [None, timedelta(hours=24), timedelta(hours=rng.uniform(-5, 60))]
        )
        rows[period, code, fuel] = {
            "period": period,
            "respondent": code,
            "respondent_name": name
            or ("New England" if code == "NGL00X" else f"Grid {code}"),
            "fueltype": fuel,
            "type_name": FUELS[fuel],
            "value": Decimal(str(value)),
            "value_units": "MW",
            "created_at": delay and period + delay,
        }

    for code, coverage in zip(
        RESPONDENT_CODES, [0.97, 0.9, 0.6, 0.3, 0.05, 1, 0.8], strict=True
    ):
        fuels = ["S", "C", "B"] if code == "NGL00X" else rng.sample(list(FUELS), 3)
        periods = [_hour_at(n) for n in range(NUM_HOURS) if rng.random() < coverage]
        if code in ("CVN00", "\U0001f600"):
            periods += [
                _hour_at(rng.randrange(NUM_HOURS) + rng.choice([0.5, 1e-9]))
                for _ in range(60)
            ]
            periods += [_hour_at(n + 0.5) for n in range(-30, 0)]
        for period in periods:
            for fuel in fuels:
                if rng.random() < 0.95:
                    value = rng.choice(
                        [0, 10, 10, -10, 20, round(rng.uniform(-5, 90), 2)]
                    )
                    spike_factor = 500 if rng.random() < 0.004 else 1
                    name = (
                        "Shared name"
                        if coverage < 0.7 and rng.random() < 0.05
                        else None
                    )
                    add_reading(
                        code, period, fuel, Decimal(str(value)) * spike_factor, name
                    )
    for offset in range(NUM_HOURS):
        add_reading("STEADY", _hour_at(offset), "C", "0.10")
        add_reading("STEADY", _hour_at(offset), "S", offset + 1)
    for year in (1969, 2001, 2031):
        add_reading("SPARSE", datetime(year, 12, 31, 23), "C", "9999999999999.99")
    link_ids = rng.sample(range(12), 12)
    for position, link_id in enumerate(link_ids):
        add_reading(f"LINK{link_id}", _hour_at(0), "B", -1, f"Name {position}")
        add_reading(f"LINK{link_id}", _hour_at(1), "B", 1, f"Name {position + 1}")
    return [{"id": 3 * i - 40, **row} for i, row in enumerate(rows.values())]


def _generate_export_rows(rng, readings):
    rows = [dict(row) for row in readings if rng.random() < 0.9]
    for row in rng.sample(rows, 300):
        overrides = rng.choice(
            [
                {},
                {rng.choice(list(row)): None},
                {"value": Decimal(1)},
                {"period": _hour_at(-99)},
            ]
        )
        rows += [{**row, **overrides}] * rng.choice([1, 1, 3])
    for row in rng.sample(rows, 60):
        row[rng.choice(list(row))] = None
    return rows + [{}] * 4


def _make_text_record(rng, hour, error_rate):
    code = rng.choice(RESPONDENT_CODES[:5])
    fuel = rng.choice(list(FUELS))
    record = {
        "period": f"{hour:%Y-%m-%dT%H}",
        "respondent": code,
        "respondent_name": rng.choice(
            [f"Grid {code}"] * 4 + ['"value": 1,\\\n\U0001f600 ' * 17]
        ),
        "fueltype": fuel,
        "type_name": FUELS[fuel],
        "value": rng.choice(VALID_NUMBERS + ["10", "11", "11.01", "0"] * 3),
        "value_units": rng.choice(["MW"] * 9 + [""]),
    }
    while rng.random() < error_rate:
        field = rng.choice([*FIELDS, "value", "value", "period"])
        record[field] = rng.choice([None, *INVALID_FIELDS[field]])
    return record


def _generate_feed_records(rng):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    noon = datetime(2024, 3, 17, 12)
    pull_times = [
        new_york_dst_gap,
        noon,
        noon + timedelta(microseconds=1),
        noon - timedelta(hours=7),
    ]
    pull_times += [noon + timedelta(hours=9, seconds=5), noon + timedelta(hours=18)]
    rows = []
    for pulled_at in rng.sample(pull_times, len(pull_times)):
        error_rate = 0.4 if pulled_at in (pull_times[2], pull_times[4]) else 0
        boundary_hours = [
            pulled_at + timedelta(hours=n) for n in (0, 1, -24, -1440, -1441)
        ]
        for _ in range(250):
            hour = (
                rng.choice(boundary_hours)
                if rng.random() < 0.1
                else _hour_at(rng.randrange(310, 316))
            )
            rows.append(
                {"pulled_at": pulled_at, **_make_text_record(rng, hour, error_rate)}
            )
    ids = rng.sample(range(-3000, 3000), len(rows) - 2) + [-(2**63), 2**63 - 1]
    rows = [
        {"record_id": record_id, **row}
        for record_id, row in zip(ids, rows, strict=True)
    ]
    return rows + rng.choices(rows, k=100) + [rows[0]] * 500


def _generate_api_pages(rng):
    pages = {}

    def add_page(fetch_id, offset, length, num_records, total):
        records = [
            _make_text_record(rng, _hour_at(rng.randrange(3)), 0.02)
            for _ in range(num_records)
        ]
        data = [
            {name.replace("_", "-"): text for name, text in row.items()}
            for row in records
        ]
        for row in data:
            row.update(
                rng.choice([{}, {}, {"value": 12.345}, {"value": -7}, {"extra": [{}]}])
            )
        response = {
            "data": data,
            "total": rng.choice([total, total, str(total), "n/a", None]),
        }
        body = json.dumps({"response": response}, indent=rng.choice([None, 2]))
        pages[fetch_id, offset] = {
            "fetch_id": fetch_id,
            "fetched_at": _hour_at(400 + 9 * rng.randrange(4)),
            "page_offset": offset,
            "page_length": length,
            "http_status": rng.choice([200] * 30 + [500, None]),
            "body": body,
        }

    for fetch_id in range(80):
        length_choices = rng.choice([[2], [2], [1, 2, 3], [2, 2, 2, 0]])
        lengths = rng.choices(length_choices, k=rng.randrange(1, 7))
        record_counts = [length + (rng.random() < 0.1) for length in lengths[:-1]]
        record_counts.append(rng.randrange(max(lengths[-1], 1)))
        for _ in range(rng.choice([0, 0, 3])):
            add_page(
                fetch_id, rng.randrange(-2, 14), 2, rng.randrange(3), sum(record_counts)
            )
        for i, length in enumerate(lengths):
            if rng.random() < 0.97:
                add_page(
                    fetch_id,
                    sum(lengths[:i]),
                    length,
                    record_counts[i],
                    sum(record_counts),
                )
    rows = rng.sample(list(pages.values()), len(pages))
    for row, body in zip(rows, MALFORMED_BODIES, strict=False):
        row["body"] = body
    return [{"page_id": page_id, **row} for page_id, row in enumerate(rows)]


def _generate_charge_sessions(rng):
    rows = []
    for session_id in range(400):
        plugged_at = _hour_at(
            rng.randrange(-48, NUM_HOURS + 48) + rng.choice([0, 0.5, rng.random()])
        )
        duration_hours = rng.choice(
            [None, 0, -1, 1, 1e-6, 900, *(rng.uniform(0, 12) for _ in range(6))]
        )
        rows.append(
            {
                "session_id": session_id,
                "account_id": rng.choice([None, 1, 2, 3]),
                "respondent": rng.choice(
                    [*RESPONDENT_CODES, None, "UNKNOWN", "SPARSE", "LINK0"]
                ),
                "plugged_at": plugged_at,
                "unplugged_at": (
                    None
                    if duration_hours is None
                    else plugged_at + timedelta(hours=duration_hours)
                ),
                "energy_kwh": rng.choice(
                    [None, *map(Decimal, (0, -1, 5, 30, "41.125", 9000))]
                ),
                "max_kw": rng.choice([None, *map(Decimal, (0, "7.4", 11, 11, 150))]),
            }
        )
    open_ended_session = {
        "respondent": "NGL00X",
        "unplugged_at": datetime(9999, 1, 1),
        "max_kw": Decimal(2),
    }
    rows[0].update(open_ended_session, energy_kwh=Decimal(50))
    return rows + rng.choices(rows, k=60)


def _generate_factor_history(rng):
    fuel_names = ["Coal", "Other", "Tide", "Unused"]
    start_times = [_hour_at(offset) for offset in (-5, 30, 30, 200.5, 9000)]
    return [
        {
            "revision_id": revision_id,
            "valid_from": rng.choice(start_times),
            **_make_factor_row(rng.choice(fuel_names), rng.choice(["0.9", "0.3", "2"])),
        }
        for revision_id in rng.sample(range(99), 14)
    ]


def _generate_factor_files():
    csv_files = {
        "quoted.csv": '\r\nheader\r\n" ""Odd"", ",1e-1,more\r\n\r\nOther," 0.2 "\r\nCoal,.0000005',
        "grams.csv": "name,factor\nOther,9999.9999994\nSolar,-41\n#Tide,3\n",
        "faulty.csv": 'name,factor\nOther,1\n,1\n"",\nA\nA,1\nB,9999.9999995\nC,NaN\n  \n',
        "no_fallback.csv": "name,factor\nother,1\nOther ,1\n",
        "empty.csv": "",
    }
    return [{"file_name": name, "csv_text": text} for name, text in csv_files.items()]
