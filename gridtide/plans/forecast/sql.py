"""DuckDB SQL equivalents of the forecast feature table and train/test split, run against the landed tables."""

from gridtide.plans.fundamentals.sql import FUNDAMENTALS

_FEATURES = f"""{FUNDAMENTALS}, features AS (
    SELECT zone_code, ts, price, hour, month, (isodow(ts) - 1)::INTEGER AS dayofweek, solar, wind, consumption,
           net_surplus, lag(price, 24) OVER series AS price_lag24, lag(price, 48) OVER series AS price_lag48,
           lag(price, 168) OVER series AS price_lag168
    FROM fundamentals WINDOW series AS (PARTITION BY zone_code ORDER BY ts) QUALIFY price_lag168 IS NOT NULL
)"""

PRICE_FORECAST_FEATURES = f"WITH {_FEATURES} SELECT * FROM features"

CHRONOLOGICAL_SPLIT = f"""WITH {_FEATURES}
SELECT zone_code, ts, row_number() OVER (ORDER BY ts, zone_code) AS row_no,
       CASE WHEN count(*) OVER () - row_no < ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS split
FROM features"""
