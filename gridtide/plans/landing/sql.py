"""DuckDB SQL equivalents of the validation and load jobs for landed data."""

from gridtide.functions.sql import (
    to_berlin_time,
    count_where,
    to_market_time,
    number,
    to_utc,
)
from gridtide.sources.sql import (
    CLEARING_ENTRIES,
    DECODED_CONTRACTS,
    OUTPUT_POINTS,
    PRICE_POINTS,
    SERIES_READINGS,
    STORED_PRICES,
    WEATHER_ENTRIES,
)
from gridtide.sources.weather import WEATHER_VARIABLES

_WEATHER_COLUMNS = f"""market_code, ts, hour({to_market_time("ts")})::INTEGER AS hour,
    month({to_market_time("ts")})::INTEGER AS month, {", ".join(WEATHER_VARIABLES)}"""
_FIRST_ENTRY = "row_number() OVER (PARTITION BY market_code, ts ORDER BY fetched_at, fetch_id, entry_no) = 1"

WEATHER_HOURS = f"""{WEATHER_ENTRIES}, archive_hours AS (
    SELECT {_WEATHER_COLUMNS} FROM weather_entries WHERE request_kind = 'archive' QUALIFY {_FIRST_ENTRY}
), next_day_hours AS (
    SELECT {_WEATHER_COLUMNS} FROM weather_entries
    WHERE {to_market_time("ts")}::DATE = {to_market_time("fetched_at")}::DATE + 1 AND fetch_id IN (
        SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM screened_weather_documents
        WHERE request_kind = 'forecast' AND reason IS NULL GROUP BY market_code)
    QUALIFY {_FIRST_ENTRY}
)"""

_QUARTER_HOUR = f"""market_code, {to_utc("delivered.ts")} AS ts,
    date_trunc('quarter', {to_market_time(to_utc("delivered.ts"))})::DATE AS quarter_start"""
_FIRST_ROW = "row_number() OVER (PARTITION BY market_code, delivered.ts ORDER BY fetched_at, row_id) = 1"
_OUTPUTS = ", ".join(
    f"{number(name)} AS {name}"
    for name in ("total", "wind", "sun", "river", "geothermal")
)

GENERATION_HOURS = f"""generation_hours AS (
    SELECT *, wind + sun + river + geothermal AS renewable, 100 * renewable / nullif(total, 0) AS re_share
    FROM (SELECT {_QUARTER_HOUR}, {_OUTPUTS} FROM realtime_generation AS delivered QUALIFY {_FIRST_ROW})
)"""

CONSUMPTION_HOURS = f"""consumption_hours AS (
    SELECT {_QUARTER_HOUR}, {number("consumption_mwh")} AS consumption_mwh,
           count(*) OVER (PARTITION BY market_code, delivered.ts) AS deliveries
    FROM realtime_consumption AS delivered QUALIFY {_FIRST_ROW}
)"""

_LATEST_CHUNKS = f"""{SERIES_READINGS}, latest_chunks AS (
    SELECT zone_code, chunk_ms, last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (reason IS NULL) AS fetch_id
    FROM screened_series_chunks WHERE filter_code = 4169
    GROUP BY zone_code, chunk_ms QUALIFY chunk_ms = max(chunk_ms) OVER (PARTITION BY zone_code)
)"""

DOCUMENT_QUARANTINE = f"""
WITH {SERIES_READINGS}, {PRICE_POINTS}, {OUTPUT_POINTS}, {CLEARING_ENTRIES}, {WEATHER_ENTRIES}
SELECT * FROM (
    SELECT 'series_chunks' AS source_table, fetch_id, zone_code AS area_code, reason FROM screened_series_chunks
    UNION ALL SELECT 'price_documents', fetch_id, zone_code, reason FROM screened_price_documents
    UNION ALL SELECT 'generation_documents', fetch_id, zone_code, reason FROM screened_generation_documents
    UNION ALL SELECT 'clearing_documents', fetch_id, market_code, reason FROM screened_clearing_documents
    UNION ALL SELECT 'weather_documents', fetch_id, market_code, reason FROM screened_weather_documents)
WHERE reason IS NOT NULL"""

LATEST_CHUNK_SUMMARY = f"""WITH {_LATEST_CHUNKS}
SELECT zone_code, chunk_ms, count(reading) AS hours, {count_where("reading < 0")} AS negative_hours,
       min(reading) AS min_price, max(reading) AS max_price, min(ts) AS first_ts, max(ts) AS last_ts
FROM latest_chunks LEFT JOIN series_readings USING (zone_code, chunk_ms, fetch_id) GROUP BY ALL"""

LATEST_CHUNK_PRICES = f"""WITH {_LATEST_CHUNKS}
SELECT zone_code, ts, reading AS price_eur_mwh, reading < 0 AS negative_price
FROM latest_chunks JOIN series_readings USING (zone_code, chunk_ms, fetch_id)"""

STORED_PRICE_LOCAL_TIMES = f"""WITH {STORED_PRICES}
SELECT line_id, zone_code, ts, date_trunc('hour', ts) AS hour_ts,
       strftime(wall, '%Y-%m-%d %H:%M:%S') || printf('%+03d:00', date_diff('hour', ts, wall)) AS local_time,
       hour(wall)::INTEGER AS local_hour, price_eur_mwh
FROM (SELECT *, {to_berlin_time("ts")} AS wall FROM stored_prices)"""

INTRADAY_CONTRACT_DECODE = f"""WITH {DECODED_CONTRACTS}
SELECT DISTINCT row_id, market_code, contract_name, weighted_avg_price, ts IS NOT NULL AS is_valid, ts,
       hour({to_market_time("ts")})::INTEGER AS hour
FROM decoded_contracts"""

WEATHER_ARCHIVE_HOURS = f"WITH {WEATHER_HOURS} SELECT * FROM archive_hours"

WEATHER_NEXT_DAY = f"WITH {WEATHER_HOURS} SELECT * FROM next_day_hours"

REALTIME_GENERATION_LOAD = f"WITH {GENERATION_HOURS} SELECT * FROM generation_hours"

REALTIME_CONSUMPTION_LOAD = f"""WITH {CONSUMPTION_HOURS}
SELECT market_code, quarter_start, sum(deliveries)::BIGINT AS rows_read, count(*) AS hours,
       {count_where("consumption_mwh IS NULL")} AS null_hours, sum(consumption_mwh) AS total_mwh,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM consumption_hours GROUP BY ALL"""

PRICE_CORRECTION_UPSERT = f"""
SELECT zone_code, {to_utc("ts")} AS ts, prices[-1] AS price_eur_mwh, prices[1] AS first_price,
       prices[-1] != prices[1] AS is_corrected, deliveries, {to_utc("updated_at")} AS updated_at
FROM (
    SELECT zone_code, ts, list(price_eur_mwh ORDER BY fetched_at, row_id) AS prices,
           count(DISTINCT row_id) AS deliveries, max(fetched_at) AS updated_at
    FROM zone_prices WHERE isfinite(price_eur_mwh) GROUP BY ALL)"""
