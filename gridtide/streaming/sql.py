"""DuckDB queries over the landed tables that give each stream's expected output once all input is processed."""

from gridtide.functions.sql import count_where, percent_change
from gridtide.plans.intraday.sql import MARKET_SPREADS
from gridtide.plans.zones.sql import HOURLY_PRICES
from gridtide.sources.sql import SERIES_READINGS

STREAM_SERIES_INGEST = f"""WITH {SERIES_READINGS}
SELECT zone_code, filter_code, ts, round_even(reading, 2) AS reading, fetch_id FROM series_readings
QUALIFY row_number() OVER (PARTITION BY zone_code, filter_code, ts ORDER BY fetched_at, fetch_id, entry_no) = 1"""

STREAM_HOURLY_ZONE_MEAN = f"WITH {HOURLY_PRICES} SELECT * FROM hourly_means"

STREAM_DAILY_ZONE_SUMMARY = f"""WITH {HOURLY_PRICES}
SELECT zone_code, ts::DATE AS date, count(on_time) AS readings, {count_where("on_time < 0")} AS negative_readings,
       {count_where("late")} AS late_rows, avg(on_time) AS avg_price, min(on_time) AS min_price,
       max(on_time) AS max_price
FROM (SELECT *, fetched_at > ts + INTERVAL 48 HOUR AS late, if(late, NULL, price) AS on_time FROM readings)
GROUP BY ALL"""

STREAM_FEATURE_REFRESH = f"""WITH {HOURLY_PRICES}
SELECT *, avg(price) OVER (series ROWS 23 PRECEDING) AS price_ma24h,
       avg(price) OVER (series ROWS 167 PRECEDING) AS price_ma7d,
       stddev_samp(price) OVER (series ROWS 23 PRECEDING) AS price_std24h,
       lag(price, 24) OVER series AS price_lag24, lag(price, 48) OVER series AS price_lag48,
       lag(price, 168) OVER series AS price_lag168,
       {percent_change("price", "lag(price) OVER series")} AS price_return_pct
FROM hourly_prices WINDOW series AS (PARTITION BY zone_code ORDER BY ts)"""

STREAM_INTRADAY_SPREAD = (
    f"WITH {MARKET_SPREADS} SELECT * EXCLUDE (hour, month) FROM spreads"
)
