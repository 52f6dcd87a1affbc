"""Hourly weather: a JSON object of parallel arrays, one of local timestamps and one per weather variable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.clock import MARKET_TIME, parse_local_timestamp
from gridtide.functions.numbers import finite_or_null
from gridtide.sources.documents import (
    parse_json_payload,
    explode_valid_entries,
    validate_documents,
)

# Units, in order: degrees Celsius, percent, km/h and W/m2.
WEATHER_VARIABLES = [
    "temperature_2m",
    "cloudcover",
    "windspeed_10m",
    "shortwave_radiation",
]

_SCHEMA = f"hourly struct<time array<string>, {', '.join(f'{name} array<double>' for name in WEATHER_VARIABLES)}>"


def parse_weather_documents(documents: DataFrame, zone: str = MARKET_TIME) -> DataFrame:
    """Parse and validate weather documents; all five arrays must be present, valid and of equal length."""

    def parse_timestamp(text: Column) -> Column:
        return parse_local_timestamp(
            text, r"\d{4}-\d\d-\d\dT\d\d:\d\d", "yyyy-MM-dd'T'HH:mm", zone
        )

    times = F.col("document.hourly.time")
    readings = [
        F.col(f"document.hourly.{name}").alias(name) for name in WEATHER_VARIABLES
    ]
    entries = F.arrays_zip(F.transform(times, parse_timestamp).alias("ts"), *readings)

    is_valid = F.col("fits") & F.forall(
        "entries", lambda entry: entry["ts"].isNotNull()
    )
    for values in readings:
        is_valid &= F.size(values) == F.size(times)
    return validate_documents(
        parse_json_payload(documents, _SCHEMA).withColumn("entries", entries), is_valid
    )


def weather_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one row per hour, with ``ts``, the readings and arrival order columns."""
    readings = [
        finite_or_null(f"entry.{name}").alias(name) for name in WEATHER_VARIABLES
    ]
    return explode_valid_entries(parsed).select(
        "market_code", "entry.ts", *readings, "fetched_at", "fetch_id", "entry_no"
    )
