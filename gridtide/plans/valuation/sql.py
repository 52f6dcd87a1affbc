"""DuckDB reference queries for the valuation jobs, run against the landed tables."""

from gridtide.functions.generation import RENEWABLE_CODES, SOURCE_NAMES
from gridtide.functions.sql import to_market_time, to_utc
from gridtide.plans.dashboard.sql import GENERATION_MIX, PRICE_HISTORY
from gridtide.sources.sql import CLEARING_ENTRIES

SOURCE_CAPTURE_PRICES = f"""WITH {PRICE_HISTORY}, {GENERATION_MIX}
SELECT zone_code, year(start)::INTEGER AS year, month(start)::INTEGER AS month, psr_type,
       coalesce((MAP {SOURCE_NAMES})[psr_type], psr_type) AS source,
       psr_type IN {tuple(RENEWABLE_CODES)} AS is_renewable, count(*) AS hours, sum(energy) AS energy_mwh,
       sum(energy * price) AS revenue_eur, avg(price) AS avg_price,
       sum(energy * price) / nullif(sum(energy), 0) AS capture_price,
       100 * sum(if(price < 0, energy, 0)) / nullif(sum(energy), 0) AS negative_energy_pct
FROM (SELECT zone_code, date_trunc('hour', ts) AS start, psr_type, avg(mw) AS energy FROM source_means GROUP BY ALL)
JOIN (SELECT zone_code, date_trunc('hour', ts) AS start, avg(price_eur_mwh) AS price FROM prices_daily GROUP BY ALL)
USING (zone_code, start)
GROUP BY ALL"""

LIRA_RATE_REVALUATION = f"""WITH {CLEARING_ENTRIES}, rates AS (
    SELECT {to_market_time(to_utc("ts"))}::DATE AS rate_date, sum(price) / sum(price_eur) AS try_per_eur
    FROM (
        FROM day_ahead_prices WHERE isfinite(price) AND isfinite(price_eur) AND price > 0 AND price_eur > 0
        QUALIFY row_number() OVER (PARTITION BY market_code, ts ORDER BY fetched_at, row_id) = 1)
    GROUP BY ALL
), cleared AS (
    SELECT *, {to_market_time("ts")}::DATE AS day FROM clearing_entries
    QUALIFY rank() OVER (PARTITION BY market_code, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT market_code, ts, price AS price_try, round_even(price / 35, 2) AS fixed_price_eur, rate_date, try_per_eur,
       price / try_per_eur AS price_eur, 100 * (try_per_eur / 35 - 1) AS fixed_error_pct
FROM cleared ASOF LEFT JOIN rates ON day >= rate_date"""
