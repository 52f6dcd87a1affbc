"""DuckDB common table expressions over the landed feeds, shared by the other ``sql`` modules.

DuckDB has no XML reader, so XML is parsed with regular expressions. These handle the documents that
the feeds send, not arbitrary well-formed XML.
"""

from gridtide.functions.sql import parse_timestamp_strict, number, to_utc
from gridtide.sources.weather import WEATHER_VARIABLES

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_NUMERIC_OR_NULL = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"


def _rejection_reason_sql(is_well_formed: str, is_valid: str) -> str:
    return rf"""CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http'
        WHEN NOT regexp_matches(coalesce(payload, ''), '\S') THEN 'empty'
        WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed'
        WHEN ({is_valid}) IS NOT TRUE THEN 'invalid'
    END"""


def _all_items_match_sql(path: str, condition: str) -> str:
    return f"len(list_filter(json_extract(body, '{path}[*]'), lambda item: ({condition}) IS NOT TRUE)) = 0"


def _json_documents_sql(table: str, is_valid: str) -> str:
    return f"""screened_{table} AS (
    SELECT *, {_rejection_reason_sql("json_type(body) = 'OBJECT'", is_valid)} AS reason
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM {table})
)"""


def _xml_elements_sql(xml: str, tag: str) -> str:
    return f"regexp_extract_all({xml}, '(?s)<{tag}>(.*?)</{tag}>', 1)"


def _xml_documents_sql(
    table: str, amount_tag: str, default_minutes: int, label_columns: str
) -> str:
    is_well_formed = r"""len(regexp_extract_all(payload, '<\w([^>]*[^/>])?>'))
        = len(regexp_extract_all(payload, '</[^>]+>'))
        AND regexp_extract(payload, '<(\w+)', 1) = nullif(regexp_extract(payload, '</(\w+)>\s*$', 1), '')"""
    start = parse_timestamp_strict("start_text", "%Y-%m-%dT%H:%MZ")
    is_valid = rf"""fetch_id NOT IN (
            SELECT fetch_id FROM raw_{table}
            WHERE start_text IS NOT NULL AND {start} IS NULL
               OR NOT regexp_full_match(position_text, '[+-]?\d+')
               OR amount_text IS NOT NULL AND {number("amount_text")} IS NULL)"""
    return f"""raw_{table} AS (
    SELECT * EXCLUDE (point), coalesce({_xml_elements_sql("point", "position")}[1], '1') AS position_text,
           {_xml_elements_sql("point", amount_tag)}[1] AS amount_text
    FROM (
        SELECT * EXCLUDE (period), {_xml_elements_sql("period", "start")}[1] AS start_text,
               {_xml_elements_sql("period", "resolution")}[1] AS resolution,
               unnest(list_append({_xml_elements_sql("period", "Point")}, '')) AS point
        FROM (
            SELECT fetch_id, {label_columns}, unnest({_xml_elements_sql("series", "Period")}) AS period
            FROM (SELECT fetch_id, unnest({_xml_elements_sql("payload", "TimeSeries")}) AS series FROM {table})))
), screened_{table} AS (
    SELECT * EXCLUDE (payload), {_rejection_reason_sql(is_well_formed, is_valid)} AS reason FROM {table}
), points_of_{table} AS (
    SELECT *, TRY_CAST(amount_text AS DOUBLE) AS amount,
           {start} + to_minutes((TRY_CAST(position_text AS BIGINT) - 1) * CASE
               WHEN resolution IS NULL THEN {default_minutes}
               WHEN resolution = 'PT60M' THEN 60 WHEN resolution = 'PT30M' THEN 30 ELSE 15 END) AS ts
    FROM raw_{table} JOIN screened_{table} USING (fetch_id)
    WHERE reason IS NULL AND start_text IS NOT NULL AND amount_text IS NOT NULL
)"""


_IS_VALID_PAIR = f"""json_array_length(item) = 2 AND json_type(item, '$[0]') IN ('BIGINT', 'UBIGINT')
    AND json_type(item, '$[1]') IN {_NUMERIC_OR_NULL}"""
_VALID_CHUNK = f"coalesce(json_type(body, '$.series'), 'NULL') IN ('NULL', 'ARRAY') AND {_all_items_match_sql('$.series', _IS_VALID_PAIR)}"

# "age" ranks the chunks of each series by recency; the latest is 1.
SERIES_READINGS = f"""{_json_documents_sql("series_chunks", _VALID_CHUNK)}, series_readings AS (
    SELECT * EXCLUDE (pair), epoch_ms(CAST(pair ->> 0 AS BIGINT)) AS ts, CAST(pair ->> 1 AS DOUBLE) AS reading
    FROM (
        SELECT zone_code, filter_code, chunk_ms, age, fetched_at, fetch_id,
               unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS entry_no
        FROM (
            SELECT *, json_extract(body, '$.series[*]') AS pairs,
                   dense_rank() OVER (PARTITION BY zone_code, filter_code ORDER BY chunk_ms DESC) AS age
            FROM screened_series_chunks)
        WHERE reason IS NULL)
    WHERE reading IS NOT NULL
)"""

PRICE_POINTS = _xml_documents_sql(
    "price_documents",
    "price.amount",
    60,
    f"""coalesce({_xml_elements_sql("series", "currency_Unit.name")}[1], 'EUR') AS currency,
        coalesce({_xml_elements_sql("series", "price_Measure_Unit.name")}[1], 'MWH') AS unit""",
)

OUTPUT_POINTS = _xml_documents_sql(
    "generation_documents",
    "quantity",
    15,
    f"coalesce({_xml_elements_sql('series', 'psrType')}[1], 'Unknown') AS psr_type",
)

CLEARING_ENTRIES = f"""{_json_documents_sql("clearing_documents", "true")}, clearing_entries AS (
    SELECT market_code, fetched_at, fetch_id, TRY_CAST(item ->> 'ptf' AS DOUBLE) AS price,
           {parse_timestamp_strict("item ->> 'date'", "%Y-%m-%dT%H:%M:%S+03:00")} - INTERVAL 3 HOUR AS ts
    FROM (
        SELECT market_code, fetched_at, fetch_id, unnest(json_extract(body, '$.body.ptfSmfList[*]')) AS item
        FROM screened_clearing_documents WHERE reason IS NULL)
    WHERE json_type(item, '$.ptf') IN {_NUMERIC} AND ts IS NOT NULL
)"""

_LOCAL_MINUTE = parse_timestamp_strict("item ->> '$'", "%Y-%m-%dT%H:%M")
_VALID_WEATHER = " AND ".join(
    f"""json_type(body, '$.hourly.{name}') = 'ARRAY' AND {_all_items_match_sql(f"$.hourly.{name}", is_valid_item)}
        AND json_array_length(body, '$.hourly.{name}') = json_array_length(body, '$.hourly.time')"""
    for name, is_valid_item in {
        "time": f"{_LOCAL_MINUTE} IS NOT NULL",
        **dict.fromkeys(WEATHER_VARIABLES, f"json_type(item) IN {_NUMERIC_OR_NULL}"),
    }.items()
)
_WEATHER_LISTS = ", ".join(
    f"TRY_CAST(unnest(json_extract_string(body, '$.hourly.{name}[*]')) AS DOUBLE) AS {name}"
    for name in WEATHER_VARIABLES
)

WEATHER_ENTRIES = f"""{_json_documents_sql("weather_documents", _VALID_WEATHER)}, weather_entries AS (
    SELECT * EXCLUDE (item), {_LOCAL_MINUTE} - INTERVAL 3 HOUR AS ts
    FROM (
        SELECT market_code, request_kind, {to_utc("fetched_at")} AS fetched_at, fetch_id, {_WEATHER_LISTS},
               unnest(json_extract(body, '$.hourly.time[*]')) AS item,
               generate_subscripts(json_extract(body, '$.hourly.time[*]'), 1) AS entry_no
        FROM screened_weather_documents WHERE reason IS NULL)
)"""

STORED_PRICES = rf"""stored_prices AS (
    SELECT line_id, zone_code, {number("csv_line[27:]")} AS price_eur_mwh,
           {to_utc("try_strptime(csv_line[:25], '%Y-%m-%d %H:%M:%S%z')")} AS ts
    FROM stored_price_lines
    WHERE regexp_matches(csv_line, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d,')
      AND ts IS NOT NULL AND price_eur_mwh IS NOT NULL
)"""

DECODED_CONTRACTS = f"""decoded_contracts AS (
    SELECT *, {parse_timestamp_strict("'20' || contract_name[3:10]", "%Y%m%d%H")} - INTERVAL 3 HOUR AS ts FROM intraday_contracts
)"""
