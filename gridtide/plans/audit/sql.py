"""DuckDB reference queries that compute the expected audit results from the landed tables."""

from gridtide.functions.sql import count_where
from gridtide.plans.dashboard.sql import PRICE_HISTORY, ZONE_PRICES
from gridtide.plans.intraday.sql import AUCTION_PRICES
from gridtide.plans.landing.sql import (
    CONSUMPTION_HOURS,
    GENERATION_HOURS,
    PRICE_CORRECTION_UPSERT,
    WEATHER_HOURS,
)
from gridtide.plans.zones.sql import HOURLY_PRICES
from gridtide.sources.sql import DECODED_CONTRACTS, SERIES_READINGS

FEED_GAP_REPORT = f"""
WITH {HOURLY_PRICES}, {SERIES_READINGS}, {AUCTION_PRICES}, {DECODED_CONTRACTS}, {GENERATION_HOURS},
{CONSUMPTION_HOURS}, {WEATHER_HOURS}, usable(feed, area_code, ts) AS (
    SELECT 'zone_prices', zone_code, ts FROM hourly_prices
    UNION ALL SELECT 'series_' || filter_code, zone_code, ts FROM series_readings
              WHERE filter_code IN (4169, 4067, 4068, 410)
    UNION ALL SELECT 'day_ahead_prices', market_code, ts FROM auction_prices
    UNION ALL SELECT 'intraday_contracts', market_code, ts FROM decoded_contracts
              WHERE ts IS NOT NULL AND isfinite(weighted_avg_price)
    UNION ALL SELECT 'realtime_generation', market_code, ts FROM generation_hours WHERE re_share IS NOT NULL
    UNION ALL SELECT 'realtime_consumption', market_code, ts FROM consumption_hours WHERE consumption_mwh IS NOT NULL
    UNION ALL SELECT 'weather_archive', market_code, ts FROM archive_hours WHERE COLUMNS(*) IS NOT NULL
), covered AS (SELECT DISTINCT feed, area_code, date_trunc('hour', ts) AS ts FROM usable)
SELECT feed, area_code, gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours, is_open
FROM (
    SELECT feed, area_code, ts + INTERVAL 1 HOUR AS gap_start, lead(ts) OVER area IS NULL AS is_open,
           coalesce(lead(ts) OVER area, max(ts) OVER (PARTITION BY feed) + INTERVAL 1 HOUR) AS gap_end
    FROM covered WINDOW area AS (PARTITION BY feed, area_code ORDER BY ts))
WHERE gap_start < gap_end"""

PRICE_FEED_RECONCILIATION = f"""WITH {PRICE_HISTORY}, {ZONE_PRICES}, offers(feed, zone_code, instant, price) AS (
    SELECT 1, zone_code, ts, price_eur_mwh FROM prices_daily
    UNION ALL SELECT 2, zone_code, ts, price_eur_mwh FROM prices_europe WHERE currency = 'EUR'
    UNION ALL SELECT 3, zone_code, ts, price_eur_mwh FROM ({PRICE_CORRECTION_UPSERT})
), gaps AS (
    SELECT zone_code, ts, list(feed) AS feeds, if(count(*) > 1, round(max(price) - min(price), 6), NULL) AS gap
    FROM (SELECT feed, zone_code, date_trunc('hour', instant) AS ts, avg(price) AS price FROM offers GROUP BY ALL)
    GROUP BY ALL
)
SELECT zone_code, ts::DATE AS date, {count_where("1 IN feeds")} AS history_hours,
       {count_where("2 IN feeds")} AS document_hours, {count_where("3 IN feeds")} AS reading_hours,
       count(gap) AS compared_hours, {count_where("gap > 0.01")} AS mismatched_hours, max(gap) AS max_gap,
       first(ts ORDER BY gap DESC, ts) FILTER (gap > 0.01) AS worst_ts
FROM gaps GROUP BY ALL"""
