"""DuckDB reference queries for the zone price reports, run against the landed tables."""

from gridtide.functions.sql import to_berlin_time, count_where, percent_change, to_utc

HOURLY_PRICES = f"""readings AS (
    SELECT row_id, zone_code, {to_utc("ts")} AS ts, {to_utc("fetched_at")} AS fetched_at, price_eur_mwh,
           CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END AS price
    FROM zone_prices
), hourly_means AS (
    SELECT zone_code, date_trunc('hour', ts) AS ts, count(*) AS readings, avg(price) AS avg_price
    FROM readings WHERE price IS NOT NULL GROUP BY ALL
), hourly_prices AS (
    SELECT zone_code, ts, round(avg_price, 9) AS price FROM hourly_means
)"""

ZONE_HOURLY_RESAMPLE = f"""WITH {HOURLY_PRICES}
SELECT zone_code, ts, coalesce(readings, 0) AS readings, avg_price AS price_eur_mwh
FROM (
    SELECT zone_code, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM readings GROUP BY zone_code)
LEFT JOIN hourly_means USING (zone_code, ts)"""

ROLLING_FEATURES_BY_TIME = f"""WITH {HOURLY_PRICES}
SELECT *, count(*) OVER one_day AS hours_24h, count(*) OVER one_week AS hours_7d,
       avg(price) OVER one_day AS price_ma24h, avg(price) OVER one_week AS price_ma7d,
       stddev_samp(price) OVER one_day AS price_std24h
FROM hourly_prices
WINDOW one_day AS (PARTITION BY zone_code ORDER BY ts RANGE INTERVAL 23 HOUR PRECEDING),
       one_week AS (PARTITION BY zone_code ORDER BY ts RANGE INTERVAL 167 HOUR PRECEDING)"""


def _lagged_price_sql(hours: int) -> str:
    return f"(SELECT price FROM hourly_prices WHERE zone_code = own.zone_code AND ts = own.ts - INTERVAL {hours} HOUR)"


LAG_FEATURES_BY_TIME = f"""WITH {HOURLY_PRICES}
SELECT *, {_lagged_price_sql(24)} AS price_lag24, {_lagged_price_sql(48)} AS price_lag48, {_lagged_price_sql(168)} AS price_lag168,
       {percent_change("price", _lagged_price_sql(1))} AS price_return_pct
FROM hourly_prices AS own"""

LOCAL_DAY_SUMMARY = f"""WITH {HOURLY_PRICES}
SELECT zone_code, local_date, count(*) AS hours,
       ((epoch(timezone('Europe/Berlin', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Berlin', local_date::TIMESTAMP))) / 3600)::INTEGER AS day_hours,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       {count_where("price < 0")} AS negative_hours,
       avg(price) FILTER (is_peak) AS peak_avg_price, avg(price) FILTER (NOT is_peak) AS offpeak_avg_price
FROM (
    SELECT *, {to_berlin_time("ts")} AS wall, wall::DATE AS local_date,
           hour(wall) BETWEEN 8 AND 20 AND isodow(wall) <= 5 AS is_peak
    FROM hourly_prices)
GROUP BY zone_code, local_date"""

ZONE_MONTHLY_MARGINS = f"""WITH {HOURLY_PRICES}
SELECT zone_code, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, count(*) AS hours, avg(price) AS avg_price,
       {count_where("price < 0")} AS negative_hours, {count_where("price > 200")} AS spike_hours,
       avg(price - 70) AS avg_spark_spread, {count_where("price > 70")} AS profitable_hours
FROM hourly_prices GROUP BY ALL"""

ZONE_LAST_24_HOURS = f"""WITH {HOURLY_PRICES}
SELECT zone_code, count(*) AS readings, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM readings WHERE price IS NOT NULL AND ts >= (SELECT max(fetched_at) - INTERVAL 24 HOUR FROM readings)
GROUP BY ALL"""

TRAILING_90_DAY_EXPORT = f"""WITH {HOURLY_PRICES}
SELECT row_id, zone_code, zone_name, ts, price_eur_mwh
FROM (SELECT *, date_trunc('hour', max(fetched_at) OVER ()) AS until FROM readings)
LEFT JOIN bidding_zones USING (zone_code)
WHERE ts >= until - INTERVAL 90 DAY AND ts < until"""

POOLED_RETURNS = f"""WITH {HOURLY_PRICES}
SELECT {percent_change("price", "lag(price) OVER (PARTITION BY zone_code ORDER BY ts)")} AS price_return_pct
FROM hourly_prices QUALIFY price_return_pct IS NOT NULL"""

POOLED_RETURN_VAR = f"""
SELECT n_returns, sorted[n_returns // 20 + 1] AS var_95, list_avg(sorted[:n_returns // 20]) AS cvar_95
FROM (
    SELECT count(*) AS n_returns, list(price_return_pct ORDER BY price_return_pct) AS sorted
    FROM ({POOLED_RETURNS}))"""
