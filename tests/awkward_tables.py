"""Small landed tables that cover edge cases. All values, including the malformed payloads, are synthetic."""

import json
import math
import random
from datetime import timedelta
from itertools import count

from tests.support import (
    DAY,
    HOUR,
    at,
    chunk_json,
    document_xml,
    element_xml,
    write_landed_file,
    period_xml,
    source_xml,
    weather_json,
)

# The ten weeks from this date span a quarter boundary and the autumn DST transition.
START = at("2025-09-15 00:00")
WEEK = 7 * DAY

INVALID_PRICES = [None, math.nan, math.inf, -math.inf]
INVALID_NUMBERS = [None, "", "NaN", "12,5", "3 MWh", "1e999", ".5", "5.", "0x10", "1d"]
FAILED_RESPONSES = [
    (None, None),
    (500, "{}"),
    (200, None),
    (200, " \n"),
    (200, "<html><body>Down<br></body></html>"),
]

ZONES = [
    ("HOT", 'Hub, "old" town', "A", 1),
    ("hot", "", "A", 2),
    ("HOT ", " Søndre\nfjord\\ ", "A", 4),
    ("SILENT", None, "A", 6),
    ("NO_HUB_1", "Twin", "B", 2),
    ("NO_HUB_2", "Twin", "B", 3),
    ("UNPRICED_HUB", "Idle", "B", 1),
    ("ALONE", "Island", "C", 1),
    ("FLAT_HUB", "Flat", "D", 1),
    ("FLAT", "Flatter", "D", 2),
    ("EARLY", "Gone", "E", 1),
    ("LATE", "New", "E", 2),
]


def write_edge_case_tables(output_dir) -> None:
    """Write all twelve tables, each with its rows shuffled and split across two files."""
    rng = random.Random(7)
    tables = {
        "bidding_zones": list(ZONES),
        "zone_prices": _with_ids(rng, _zone_prices(rng), replays=True),
        "stored_price_lines": _with_ids(rng, _stored_lines(rng)),
        "series_chunks": _with_ids(rng, _series_chunks(rng)),
        "price_documents": _with_ids(rng, _price_documents(rng)),
        "generation_documents": _with_ids(rng, _generation_documents(rng)),
        "clearing_documents": _with_ids(rng, _clearing_documents(rng)),
        "weather_documents": _with_ids(rng, _weather_documents(rng)),
        **{
            table: _with_ids(rng, rows, replays=True)
            for table, rows in _market_tables(rng).items()
        },
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_landed_file(output_dir, table, rows[::2])
        write_landed_file(output_dir, table, rows[1::2])


def _with_ids(rng, rows, replays=False):
    rows = list(rows)
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in zip(count(-5, 3), rows)]
    return rows_with_ids + (
        rng.sample(rows_with_ids, len(rows_with_ids) // 20) if replays else []
    )


def _price(rng):
    """Return a random price, biased towards ties, zero and exact threshold values."""
    return (
        rng.choice([0.0, 5.0, -25.0, 30.0, 70.0, 200.0])
        if rng.random() < 0.3
        else round(rng.gauss(60, 70), 2)
    )


def _zone_prices(rng):
    # Zone "hot" has a gap of over two weeks, followed by data for only every ninth hour.
    hours_by_zone = {
        "HOT": range(1680),
        "hot": [*range(500), *range(900, 1680, 9)],
        "HOT ": range(1680),
        "NO_HUB_1": range(30),
        "NO_HUB_2": range(29, 60),
        "ALONE": [990],
        "EARLY": range(10),
        "LATE": range(1660, 1680),
        "UNLISTED": range(970, 1010),
    }
    for zone, zone_hours in hours_by_zone.items():
        for hour in zone_hours:
            for quarter in range(4 if zone == "HOT " and hour > 1500 else 1):
                ts = START + hour * HOUR + timedelta(minutes=15 * quarter)
                price = (
                    rng.choice(INVALID_PRICES)
                    if len(zone_hours) > 50 and rng.random() < 0.03
                    else _price(rng)
                )
                yield zone, ts, price, ts + rng.choice([-12, -12, 48, 49]) * HOUR * (
                    hour < 1600
                )
    for _ in range(2500):
        yield "HOT", START + 100 * HOUR, _price(rng), START + rng.randrange(5, 9) * DAY
    for hour in range(50):
        yield "FLAT_HUB", START + hour * HOUR, 0.1, START
        yield "FLAT", START + hour * HOUR, 0.0, START
        yield "UNPRICED_HUB", START + hour * HOUR, rng.choice(INVALID_PRICES), START
    yield "EARLY", START - 400 * DAY + timedelta(microseconds=7), 1e6, START


def _stored_lines(rng):
    for hour in range(300):
        offset = rng.choice([0, 1, 2])
        line = f"{START + (hour + offset) * HOUR:%Y-%m-%d %H:%M:%S}+0{offset}:00"
        for _ in range(rng.choice([1, 1, 2])):
            yield "HOT", f"{line},{_price(rng)}"
    yield "ONE_LINE", "2025-10-26 02:30:00-03:30, +1.25e2 "
    for line in [
        "2025-10-26 02:00:00+02:00,0",
        "2025-10-26 02:00:00+01:00,-4000",
        "2025-10-28 02:00:00+01:00,20000",
    ]:
        yield "CLOCK", line
    for line in [
        "timestamp,price_eur_mwh",
        "",
        "2025-09-15 0",
        "2025-02-30 00:00:00+00:00,1",
        "2025-09-15 00:00:00,1",
    ]:
        yield "HOT", line
    for raw_price in [*filter(None, INVALID_NUMBERS), "", "1,2", '"7"']:
        yield "NO_LINES", f"2025-09-15 00:00:00+00:00,{raw_price}"


def _series_chunks(rng):
    def generate_values(zone, code):
        if zone == "FLAT_HUB" and code != 410:
            return [0.1] * 169
        # Avoid 5 in the third decimal place: whether it is a rounding tie depends on the floating-point representation.
        return [
            (
                None
                if rng.random() < 0.02
                else round(_price(rng) + rng.choice([0, 0, 0.004]), 3)
            )
            for _ in range(169)
        ]

    weeks_by_zone = {"HOT": [0, 1, 2, 5, 6], "FLAT_HUB": [0, 1], "ALONE": [3]}
    for zone, zone_weeks in weeks_by_zone.items():
        for week in zone_weeks:
            start = START + week * WEEK
            for code in (4169, 4067, 4068, 410, 1):
                for _ in range(12 if (zone, week) == ("HOT", 1) else 1):
                    fetched_at = start + rng.randrange(3) * DAY
                    payload = chunk_json(start, generate_values(zone, code))
                    yield zone, code, int(
                        start.timestamp() * 1000
                    ), fetched_at, 200, payload

    # 100 short chunks per series: the latest are unparseable and the oldest fall outside every date range.
    for week in range(100):
        start = START - week * WEEK + 11 * HOUR
        for code in (4169, 4067, 4068, 410):
            response = (
                FAILED_RESPONSES[week]
                if week < 5
                else (200, chunk_json(start, [_price(rng) for _ in range(7)]))
            )
            yield "LONG", code, int(start.timestamp() * 1000), start, *response
    for payload in [
        '{"series":[[1,2],[3',
        '{"series":[[1,"7"]]}',
        '{"series":[[1]]}',
        "[]",
        "{}",
    ]:
        yield "BROKEN", 4169, 0, START, 200, payload


def _price_documents(rng):
    def generate_prices(size):
        return [None if rng.random() < 0.05 else _price(rng) for _ in range(size)]

    for zone in ("HOT", "hot", "HOT ", "ALONE", "EARLY", "UNLISTED"):
        for day in range(3):
            for _ in range(15 if zone == "HOT" else 1):
                resolution, size = rng.choice(
                    [
                        ("PT60M", 20),
                        ("PT30M", 48),
                        ("PT15M", 70),
                        ("P1D", 8),
                        (None, 24),
                    ]
                )
                currency_xml = element_xml(
                    "currency_Unit.name", rng.choice([None, "EUR", "gbp"])
                )
                series = [
                    currency_xml
                    + period_xml(START + day * DAY, resolution, generate_prices(size))
                    for _ in range(rng.choice([1, 2]))
                ]
                yield zone, START + rng.randrange(2) * DAY, 200, document_xml(*series)
    valid_period = period_xml(START, "PT60M", [999])
    near_threshold_period = period_xml(START + WEEK, None, ["200.004", "-0.004"])
    yield "LATE", START, 200, document_xml(
        period_xml(None, None, [1]) + near_threshold_period
    )
    for payload in [
        document_xml(valid_period, period_xml("15.09.2025 00:00", None, [1])),
        document_xml(valid_period, period_xml(None, None, ["n/a"])),
        document_xml(valid_period.replace("<position>1", "<position>1.0")),
        document_xml(valid_period)[:-4],
        document_xml(),
    ]:
        yield "HOT", START + WEEK, 200, payload
    for response in FAILED_RESPONSES:
        yield "SILENT", START, *response


def _generation_documents(rng):
    for day in range(3):
        for _ in range(8):
            codes = rng.choices(
                ["B01", "B04", "B16", "B16", "b16", "B19", "B25", "B07", None], k=5
            )
            series = [
                source_xml(
                    code,
                    START + day * DAY,
                    rng.choice([None, "PT30M", "PT60M"]),
                    rng.choices(range(900), k=22),
                )
                for code in codes
            ]
            yield "HOT", START + rng.randrange(2) * DAY, 200, document_xml(*series)
    yield "CLOCK", START, 200, document_xml(
        source_xml("B16", at("2025-10-26 00:00"), "PT30M", [0, 0, 0, 8])
    )
    yield "HOT", START + WEEK, 200, document_xml(
        source_xml("B16", START, None, [1, "12,5"])
    )
    for response in FAILED_RESPONSES:
        yield "HOT", START + WEEK, *response


def _clearing_documents(rng):
    edge_case_entries = [
        None,
        7,
        {"ptf": 1},
        {"date": "2025-09-15T05:00:00+03:00"},
        {"date": "2025-09-15T05:00:00+03:00", "ptf": "35"},
        {"date": "2025-09-15T05:00:00+03:00", "ptf": True},
        {"date": "2025-09-15T05:00:00Z", "ptf": 35},
        {"date": "2025-09-31T05:00:00+03:00", "ptf": 35},
        {"date": "2025-09-15T05:00:00+03:00", "ptf": 7000},
    ]
    for market in ("HOT", "HOT", "HOT", "M2"):
        hours = rng.sample(range(24), 15)
        entries = [
            {
                "date": f"2025-09-15T{hour:02d}:00:00+03:00",
                "ptf": round(_price(rng) * 41, 2),
            }
            for hour in hours
        ]
        yield market, START, 200, json.dumps(
            {"body": {"ptfSmfList": edge_case_entries + entries}}, indent=1
        )
    for response in [
        *FAILED_RESPONSES,
        (200, '{"body":"none"}'),
        (200, '{"body":{"ptfSmfList":[{"date"'),
    ]:
        yield "M3", START, *response


def _weather_documents(rng):
    def generate_readings(n_hours):
        for _ in range(n_hours):
            values = [
                round(rng.gauss(15, 40), 1),
                rng.randrange(100),
                3.5,
                rng.choice([0, 400, 50000]),
            ]
            yield [None if rng.random() < 0.02 else value for value in values]

    for market in ("HOT", "SHORT", "FLAT", "NEW"):
        for week in (0, 1, 1, 2, 3, 4):
            fetched_at = START + rng.randrange(2) * DAY
            yield market, "archive", fetched_at, 200, weather_json(
                START + week * WEEK, [*generate_readings(170)]
            )
        # 21:30 UTC is already the next local day.
        for fetched_at in (START + 39 * DAY, START + 39 * DAY + 21.5 * HOUR):
            yield market, "forecast", fetched_at, 200, weather_json(
                START + 40 * DAY, [*generate_readings(46)]
            )
    yield "HOT", "Archive", START - DAY, 200, weather_json(
        START, [*generate_readings(24)]
    )
    yield "HOT", "forecast", START + 50 * DAY, 200, weather_json(
        START, [*generate_readings(3)]
    ).replace("3.5, ", "", 1)
    yield "HOT", "archive", START - DAY, 200, weather_json(
        START, [*generate_readings(3)]
    ).replace("T02:00", "T24:00")
    for response in [*FAILED_RESPONSES, (200, "{}")]:
        yield "DOWN", "forecast", START, *response


def _market_tables(rng):
    def to_raw_string(value):
        return (
            rng.choice(INVALID_NUMBERS)
            if rng.random() < 0.01
            else rng.choice(["{}", " {} ", "{}.0E+0"]).format(value)
        )

    tables = {
        "day_ahead_prices": [],
        "intraday_contracts": [],
        "realtime_generation": [],
        "realtime_consumption": [],
    }
    hours_by_market = {
        "HOT": [*range(400), *range(450, 800), *[300] * 400],
        "SHORT": range(185),
        "FLAT": range(250),
        "ONE": [5],
    }
    for market, market_hours in hours_by_market.items():
        for hour in market_hours:
            ts = START + hour * HOUR
            local_ts = START + (hour + 3) * HOUR
            fetched_at = ts + rng.randrange(3) * DAY
            price = (
                3400.0
                if market == "FLAT"
                else rng.choice(INVALID_PRICES) if rng.random() < 0.02 else _price(rng)
            )
            contract_name = rng.choice(
                ["PH{}"] * 20
                + ["ph{}-R", " PH{}", "PH25023000", "PH25091524", "PH２５091500", "PH"]
            )
            contract_name = (
                None
                if rng.random() < 0.01
                else contract_name.format(f"{local_ts:%y%m%d%H}")
            )
            intraday_price = rng.choice(
                [price, _price(rng), _price(rng), rng.choice(INVALID_PRICES)]
            )
            generation_values = [
                to_raw_string(rng.choice([0] + [9000] * 50)),
                *(to_raw_string(rng.randrange(2000)) for _ in range(4)),
            ]
            tables["day_ahead_prices"].append((market, ts, price, None, fetched_at))
            tables["intraday_contracts"].append(
                (market, contract_name, intraday_price, fetched_at)
            )
            tables["realtime_generation"].append(
                (market, ts, *generation_values, fetched_at)
            )
            tables["realtime_consumption"].append(
                (
                    market,
                    ts,
                    f"{local_ts:%H:%M}",
                    to_raw_string(rng.randrange(9000)),
                    fetched_at,
                )
            )
    return tables
