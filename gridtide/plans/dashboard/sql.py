"""DuckDB SQL equivalents of the dashboard jobs, run against the landed tables."""

from gridtide.functions.generation import RENEWABLE_CODES, SOURCE_COLUMNS, SOURCE_NAMES
from gridtide.functions.sql import (
    count_where,
    percent_change,
    regime_label,
    regime_number,
)
from gridtide.plans.bidding.sql import JOINED_HOURS
from gridtide.sources.sql import (
    CLEARING_ENTRIES,
    OUTPUT_POINTS,
    PRICE_POINTS,
    SERIES_READINGS,
    STORED_PRICES,
)

_LATEST_FIRST = "ORDER BY fetched_at DESC, fetch_id DESC"
_SPARK_SPREAD = (
    "round_even((price_eur_mwh - 70)::DECIMAL(38, 9), 2)::DOUBLE AS spark_spread"
)
_NEGATIVE_HOURS = f"{count_where('price_eur_mwh < 0')} AS negative_hours"

PRICE_HISTORY = f"""{SERIES_READINGS}, {STORED_PRICES}, fetched_prices AS (
    SELECT zone_code, ts, round_even(first(reading ORDER BY fetched_at, fetch_id, entry_no), 2) AS fetched
    FROM series_readings WHERE filter_code = 4169 AND age <= 90 GROUP BY ALL
), known_prices AS (
    SELECT zone_code, ts, first(price_eur_mwh ORDER BY line_id) AS known FROM stored_prices GROUP BY ALL
), prices_daily AS (
    SELECT zone_code, ts, coalesce(known, fetched) AS price_eur_mwh, ts::DATE AS date, hour(ts)::INTEGER AS hour,
           dayname(ts) AS weekday, isodow(ts) > 5 AS is_weekend, month(ts)::INTEGER AS month, year(ts)::INTEGER AS year,
           avg(price_eur_mwh) OVER (series ROWS 23 PRECEDING) AS price_ma24h,
           avg(price_eur_mwh) OVER (series ROWS 167 PRECEDING) AS price_ma7d,
           stddev_samp(price_eur_mwh) OVER (series ROWS 23 PRECEDING) AS price_std24h,
           price_eur_mwh < 0 AS negative_price, hour(ts) BETWEEN 8 AND 20 AND isodow(ts) <= 5 AS is_peak
    FROM known_prices FULL JOIN fetched_prices USING (zone_code, ts)
    WINDOW series AS (PARTITION BY zone_code ORDER BY ts)
), price_returns AS (
    SELECT *, {percent_change("price_eur_mwh", "lag(price_eur_mwh) OVER series")} AS price_return_pct
    FROM prices_daily WINDOW series AS (PARTITION BY zone_code ORDER BY ts)
)"""

GENERATION_MIX = f"""{OUTPUT_POINTS}, source_means AS (
    SELECT zone_code, ts, psr_type, avg(amount) AS mw
    FROM (FROM points_of_generation_documents QUALIFY rank() OVER (PARTITION BY zone_code, ts {_LATEST_FIRST}) = 1)
    GROUP BY ALL
), generation_mix AS (
    SELECT zone_code, ts,
           {", ".join(f"sum(mw) FILTER (psr_type = '{code}') AS {name}" for code, name in SOURCE_COLUMNS.items())},
           sum(mw) FILTER (psr_type NOT IN {tuple(SOURCE_NAMES)}) AS unlisted_mw,
           coalesce(sum(mw) FILTER (psr_type IN {tuple(RENEWABLE_CODES)}), 0) AS total_renewable_mw,
           sum(mw) AS total_generation_mw,
           100 * total_renewable_mw / nullif(total_generation_mw, 0) AS renewable_share_pct,
           100 * total_renewable_mw / nullif(total_generation_mw + total_renewable_mw, 0) AS legacy_share_pct
    FROM source_means GROUP BY zone_code, ts
)"""

_LONG_COLUMNS = """ts::DATE AS date, hour(ts)::INTEGER AS hour, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
    dayname(ts) AS weekday, isodow(ts) > 5 AS is_weekend,
    price_eur_mwh < 0 AS negative_price, price_eur_mwh > 200 AS price_spike"""

ZONE_PRICES = f"""{PRICE_POINTS}, prices_europe AS (
    SELECT zone_code, ts, round_even(amount, 2) AS price_eur_mwh, currency, unit, {_LONG_COLUMNS}
    FROM points_of_price_documents QUALIFY rank() OVER (PARTITION BY zone_code, ts {_LATEST_FIRST}) = 1
), listed_hours AS (
    SELECT *, count(DISTINCT zone_code) OVER (PARTITION BY coupling_code) > 1 AS compared
    FROM (SELECT zone_code, date, hour, round(avg(price_eur_mwh), 9) AS price FROM prices_europe GROUP BY ALL)
    JOIN bidding_zones USING (zone_code)
), prices_pivot AS (
    SELECT coupling_code, date, hour,
           {", ".join(f"max(price) FILTER (zone_rank = {rank}) AS price_{rank}" for rank in range(1, 7))},
           max(price) FILTER (compared) AS max_price, min(price) FILTER (compared) AS min_price,
           max_price - min_price AS price_spread,
           first(zone_code ORDER BY price, zone_rank) FILTER (compared) AS cheapest,
           first(zone_code ORDER BY price DESC, zone_rank) FILTER (compared) AS most_expensive
    FROM listed_hours GROUP BY coupling_code, date, hour
)"""

_MARKET_PRICES = f"""{CLEARING_ENTRIES}, prices_markets AS (
    SELECT market_code, ts, round_even(price / 35, 2) AS price_eur_mwh, 'TRY' AS currency, 'MWH' AS unit,
           {_LONG_COLUMNS}
    FROM clearing_entries QUALIFY rank() OVER (PARTITION BY market_code, ts {_LATEST_FIRST}) = 1
)"""


def _daily_summary_sql(source_table: str) -> str:
    return f"""
    SELECT *, {regime_label(regime_number("avg_price"))} AS price_regime
    FROM (
        SELECT zone_code, date, avg(price_eur_mwh) AS avg_price, max(price_eur_mwh) AS max_price,
               min(price_eur_mwh) AS min_price, stddev_samp(price_eur_mwh) AS std_price, {_NEGATIVE_HOURS},
               avg(price_eur_mwh) FILTER (is_peak) AS peak_avg_price,
               avg(price_eur_mwh) FILTER (NOT is_peak) AS offpeak_avg_price,
               avg(renewable_share_pct) AS avg_renewable_share_pct, avg(spark_spread) AS avg_spark_spread
        FROM {source_table} GROUP BY ALL)"""


_MERGED = f"""{PRICE_HISTORY}, {GENERATION_MIX}, merged_dataset AS (
    SELECT price.zone_code, price.ts, price_eur_mwh, date, is_peak, avg(total_renewable_mw) AS total_renewable_mw,
           avg(total_generation_mw) AS total_generation_mw, avg(renewable_share_pct) AS renewable_share_pct,
           35::DOUBLE AS gas_price, {_SPARK_SPREAD},
           spark_spread > 0 AS spark_spread_positive, price_return_pct
    FROM price_returns AS price LEFT JOIN generation_mix AS mix
      ON price.zone_code = mix.zone_code AND date_trunc('hour', price.ts) = date_trunc('hour', mix.ts)
    GROUP BY ALL
), daily_summary AS ({_daily_summary_sql("merged_dataset")})"""

PRICE_HISTORY_REFRESH = f"WITH {PRICE_HISTORY} SELECT * FROM prices_daily"

PRICE_HISTORY_SUMMARY = f"""WITH {PRICE_HISTORY}
SELECT zone_code, count(*) AS hours, avg(price_eur_mwh) AS avg_price, {_NEGATIVE_HOURS},
       min(ts) AS first_ts, max(ts) AS last_ts
FROM prices_daily GROUP BY ALL"""

LATEST_DAYS_SUMMARY = f"""WITH {PRICE_HISTORY}
SELECT zone_code, date, (row_number() OVER (PARTITION BY zone_code ORDER BY date DESC))::INTEGER AS recency,
       avg(price_eur_mwh) AS avg_price, max(price_eur_mwh) AS max_price, min(price_eur_mwh) AS min_price,
       {_NEGATIVE_HOURS}
FROM prices_daily GROUP BY zone_code, date QUALIFY recency <= 3"""

PRICE_RETURN_VAR = f"""WITH {PRICE_HISTORY}
SELECT zone_code, n_returns, sorted[n_returns // 20 + 1] AS var_95, list_avg(sorted[:n_returns // 20]) AS cvar_95
FROM (
    SELECT zone_code, count(price_return_pct) AS n_returns,
           list(price_return_pct ORDER BY price_return_pct NULLS LAST) AS sorted
    FROM price_returns GROUP BY ALL)"""

GENERATION_POINTS = f"""WITH {OUTPUT_POINTS}
SELECT fetch_id, zone_code, ts, psr_type, coalesce((MAP {SOURCE_NAMES})[psr_type], psr_type) AS source, amount AS mw,
       psr_type IN {tuple(RENEWABLE_CODES)} AS is_renewable
FROM points_of_generation_documents"""

GENERATION_MIX_BUILD = f"WITH {GENERATION_MIX} SELECT * FROM generation_mix"

MULTI_ZONE_PRICE_BUILD = f"WITH {ZONE_PRICES} SELECT * FROM prices_europe"

ZONE_PRICE_PIVOT_BUILD = f"WITH {ZONE_PRICES} SELECT * FROM prices_pivot"

CLEARING_PRICE_INGEST = f"WITH {_MARKET_PRICES} SELECT * FROM prices_markets"

ALL_MARKET_PRICE_UNION = f"""WITH {ZONE_PRICES}, {_MARKET_PRICES}
SELECT 'zone' AS feed, zone_code AS area_code, zone_name, coupling_code, ts, price_eur_mwh, currency, unit,
       negative_price, price_spike
FROM prices_europe LEFT JOIN bidding_zones USING (zone_code)
UNION ALL
SELECT 'market', market_code, NULL, NULL, ts, price_eur_mwh, currency, unit, negative_price, price_spike
FROM prices_markets"""

# Excludes last_updated, which holds the run timestamp.
MERGED_DATASET_FIGURES = f"WITH {_MERGED} SELECT * FROM merged_dataset"

DAILY_SUMMARY_BUILD = f"WITH {_MERGED} SELECT * FROM daily_summary"

LEGACY_DAILY_SUMMARY = f"""WITH {PRICE_HISTORY}, {GENERATION_MIX}, price_intervals AS (
    SELECT price.*, round_even(legacy_share_pct::DECIMAL(18, 9), 1)::DOUBLE AS renewable_share_pct,
           {_SPARK_SPREAD}
    FROM prices_daily AS price LEFT JOIN generation_mix AS mix
      ON price.zone_code = mix.zone_code AND date_trunc('hour', price.ts) = date_trunc('hour', mix.ts)
) {_daily_summary_sql("price_intervals")}"""

PRICE_GENERATION_INTERVAL_JOIN = f"""WITH {PRICE_HISTORY}, {GENERATION_MIX}
SELECT price.zone_code, price.ts, coalesce(mix.ts, price.ts) AS interval_ts, price_eur_mwh, total_renewable_mw,
       total_generation_mw, renewable_share_pct, mix.ts IS NOT NULL AS matched
FROM prices_daily AS price LEFT JOIN generation_mix AS mix
  ON price.zone_code = mix.zone_code AND date_trunc('hour', price.ts) = date_trunc('hour', mix.ts)"""

DAILY_REFRESH_RUN = f"""WITH {_MERGED}, {ZONE_PRICES}
SELECT 'prices_daily' AS table_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM prices_daily
UNION ALL SELECT 'generation_mix', count(*), min(ts)::DATE, max(ts)::DATE FROM generation_mix
UNION ALL SELECT 'prices_europe', count(*), min(date), max(date) FROM prices_europe
UNION ALL SELECT 'prices_pivot', count(*), min(date), max(date) FROM prices_pivot
UNION ALL SELECT 'merged_dataset', count(*), min(date), max(date) FROM merged_dataset
UNION ALL SELECT 'daily_summary', count(*), min(date), max(date) FROM daily_summary"""

DASHBOARD_CSV_PUBLISH = f"""WITH {_MERGED}, {ZONE_PRICES}, exported(table_name, area_code, date, amount) AS (
    SELECT 'prices_daily', zone_code, date, price_eur_mwh FROM prices_daily
    UNION ALL SELECT 'generation_mix', zone_code, ts::DATE, total_generation_mw FROM generation_mix
    UNION ALL SELECT 'prices_europe', zone_code, date, price_eur_mwh FROM prices_europe
    UNION ALL SELECT 'prices_pivot', coupling_code, date, price_spread FROM prices_pivot
    UNION ALL SELECT 'merged_dataset', zone_code, date, renewable_share_pct FROM merged_dataset
    UNION ALL SELECT 'daily_summary', zone_code, date, round_even(max_price::DECIMAL(38, 9), 2)::DOUBLE
              FROM daily_summary
)
SELECT table_name, area_code, date, count(*) AS row_count, {count_where("amount IS NULL")} AS null_values,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS avg_value
FROM exported GROUP BY ALL"""

HISTORY_RANGE_BACKFILL = f"""
WITH {ZONE_PRICES}, {GENERATION_MIX}, {JOINED_HOURS}, loaded(table_name, area_code, date, amount) AS (
    SELECT 'prices_europe', zone_code, date, price_eur_mwh FROM prices_europe
    UNION ALL SELECT 'generation_mix', zone_code, ts::DATE, total_generation_mw FROM generation_mix
    UNION ALL SELECT 'bid_history', market_code, ts::DATE, price FROM shared_hours
)
SELECT table_name, area_code, date,
       CASE WHEN date >= '2026-03-29' THEN 3 WHEN date < '2026-03-15' THEN 2 ELSE 1 END AS load_no,
       count(*) AS row_count, avg(amount) AS avg_value
FROM loaded GROUP BY ALL"""
