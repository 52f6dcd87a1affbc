"""Daily clearing prices: ``{"body": {"ptfSmfList": [{"date": ..., "ptf": ...}, ...]}}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions import evaluate_once
from gridtide.functions.clock import MARKET_TIME, parse_local_timestamp
from gridtide.functions.numbers import parse_number
from gridtide.sources.documents import (
    parse_json_payload,
    explode_valid_entries,
    validate_documents,
)

# Parse entries as variants so that one malformed entry does not invalidate the others.
_SCHEMA = "body struct<ptfSmfList array<variant>>"

_DATE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+03:00"


def parse_clearing_documents(documents: DataFrame) -> DataFrame:
    """Parse and validate clearing documents. Malformed entries never invalidate a document."""
    return validate_documents(
        parse_json_payload(documents, _SCHEMA).withColumn(
            "entries", F.col("document.body.ptfSmfList")
        ),
        F.lit(True),
    )


def clearing_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per entry with a valid local timestamp (``ts``) and a numeric ``price`` in lira."""
    raw_date = F.try_variant_get("entry", "$.date", "string")
    # Serializing to JSON preserves quotes, which distinguishes string prices from numeric ones.
    price_json = F.to_json(F.try_variant_get("entry", "$.ptf", "variant"))
    ts = parse_local_timestamp(
        raw_date, _DATE_PATTERN, "yyyy-MM-dd'T'HH:mm:ss'+03:00'", MARKET_TIME
    )
    return (
        explode_valid_entries(parsed)
        .withColumn(
            "fields",
            evaluate_once(
                F.struct(ts.alias("ts"), parse_number(price_json).alias("price"))
            ),
        )
        .select("fetch_id", "fetched_at", "market_code", "fields.*")
        .dropna(subset=["ts", "price"])
    )
