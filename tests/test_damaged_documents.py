"""Fuzz tests comparing Spark document validation with Python's parsers on randomly corrupted synthetic payloads."""

import json
import math
import random
import re
from datetime import datetime
from xml.etree import ElementTree

import pytest

from gridtide.plans.landing.quarantine import FEEDS
from tests.support import (
    at,
    chunk_json,
    document_xml,
    create_df,
    period_xml,
    to_sorted_tuples,
    source_xml,
    weather_json,
)

NOON = at("2025-04-01 12:00")
MUTATION_TOKENS = [
    *'<>/&"{}[],:.-e0 \n\\é',
    "null",
    "true",
    "NaN",
    "<x/>",
    "</Point>",
    "<Point>",
]


def corrupt_text(text: str, rng: random.Random) -> str:
    start = rng.randrange(len(text))
    end = start + rng.choice([0, 1, 1, 5, 30, len(text)])
    return text[:start] + rng.choice(["", rng.choice(MUTATION_TOKENS)]) + text[end:]


def is_reading(value) -> bool:
    return value is None or type(value) in (int, float)


def is_valid_timestamp(text, pattern: str) -> bool:
    try:
        return (
            datetime.strptime(text, pattern).strftime(pattern).zfill(len(text)) == text
        )
    except (TypeError, ValueError):
        return False


def is_valid_chunk(document: dict) -> bool:
    def is_valid_pair(pair) -> bool:
        has_valid_shape = (
            isinstance(pair, list)
            and len(pair) == 2
            and all(map(is_reading, pair))
            and pair[0] is not None
        )
        return has_valid_shape and pair[0] % 1 == 0 and abs(pair[0]) < 2.5e14

    series = document.get("series")
    return (
        series is None or isinstance(series, list) and all(map(is_valid_pair, series))
    )


def is_valid_weather(document: dict) -> bool:
    field_names = [
        "time",
        "temperature_2m",
        "cloudcover",
        "windspeed_10m",
        "shortwave_radiation",
    ]
    hourly = document.get("hourly")
    times, *readings = (
        hourly.get(name) if isinstance(hourly, dict) else None for name in field_names
    )
    return (
        all(
            isinstance(values, list) and len(values) == len(times)
            for values in (times, *readings)
        )
        and all(is_valid_timestamp(time, "%Y-%m-%dT%H:%M") for time in times)
        and all(is_reading(value) for values in readings for value in values)
    )


def get_json_rejection_reason(payload: str, is_valid) -> str | None:
    try:
        document = json.loads(payload, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    return None if is_valid(document) else "invalid"


def get_xml_rejection_reason(payload: str, amount_tag: str) -> str | None:
    try:
        # XML treats both braces alike, but ElementTree reserves "}" as its namespace separator.
        root = ElementTree.fromstring(payload.replace("}", "{"))
    except ElementTree.ParseError:
        return "malformed"

    def extract_texts(path: str) -> list[str]:
        elements = root.findall(
            "/".join(f"{{*}}{tag}" for tag in f"TimeSeries/Period/{path}".split("/"))
        )
        return [
            "" if len(element) else (element.text or "").strip() for element in elements
        ]

    def is_finite_number(text: str) -> bool:
        return re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text) and math.isfinite(
            float(text)
        )

    is_valid = (
        all(
            is_valid_timestamp(text, "%Y-%m-%dT%H:%MZ")
            for text in extract_texts("timeInterval/start")
        )
        and all(
            re.fullmatch(r"[+-]?\d+", text) for text in extract_texts("Point/position")
        )
        and all(map(is_finite_number, extract_texts(f"Point/{amount_tag}")))
    )
    return None if is_valid else "invalid"


def strip_xml_declaration(xml: str) -> str:
    return xml.partition("\n")[2]


# Maps each feed to a valid sample payload and its Python reference validator.
REFERENCE_VALIDATORS = {
    "series_chunks": (
        chunk_json(NOON, [1.5, None, -3]),
        lambda payload: get_json_rejection_reason(payload, is_valid_chunk),
    ),
    "clearing_documents": (
        json.dumps(
            {
                "body": {
                    "ptfSmfList": [{"date": "2025-04-01T00:00:00+03:00", "ptf": 1.5}]
                    * 2
                }
            }
        ),
        lambda payload: get_json_rejection_reason(payload, lambda document: True),
    ),
    "weather_documents": (
        weather_json(NOON, [(1.5, 2, 3, None)] * 2),
        lambda payload: get_json_rejection_reason(payload, is_valid_weather),
    ),
    "price_documents": (
        strip_xml_declaration(document_xml(period_xml(NOON, "PT60M", [10.25, -300]))),
        lambda payload: get_xml_rejection_reason(payload, "price.amount"),
    ),
    "generation_documents": (
        strip_xml_declaration(document_xml(source_xml("B16", NOON, None, [1025, 0]))),
        lambda payload: get_xml_rejection_reason(payload, "quantity"),
    ),
}


@pytest.mark.parametrize("feed", FEEDS)
def test_rejection_reasons_match_python_reference(spark, feed):
    (valid_payload, get_expected_reason), (parse, _) = (
        REFERENCE_VALIDATORS[feed],
        FEEDS[feed],
    )
    rng = random.Random(feed)
    payloads = sorted(
        filter(str.strip, {corrupt_text(valid_payload, rng) for _ in range(4000)})
    )
    rows = [(fetch_id, 200, payload) for fetch_id, payload in enumerate(payloads)]
    parsed_df = parse(
        create_df(spark, "fetch_id bigint, http_status int, payload string", rows)
    )
    reasons = to_sorted_tuples(parsed_df.select("payload", "reason"))
    assert {None, "malformed"} <= {reason for _, reason in reasons}
    assert [
        (payload, reason)
        for payload, reason in reasons
        if reason != get_expected_reason(payload)
    ] == []
