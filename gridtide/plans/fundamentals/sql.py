"""DuckDB SQL equivalents of the fundamentals reports, run against the landed tables."""

from gridtide.functions.sql import (
    correlation,
    count_where,
    percent_where,
    regime_label,
    regime_number,
)
from gridtide.sources.sql import SERIES_READINGS

FUNDAMENTALS = f"""{SERIES_READINGS}, first_readings AS (
    SELECT zone_code, filter_code, ts, first(reading ORDER BY fetched_at, fetch_id, entry_no) AS reading
    FROM series_readings WHERE age <= 52 GROUP BY ALL
), fundamentals AS (
    SELECT *, wind + solar - consumption AS net_surplus, hour(ts)::INTEGER AS hour, month(ts)::INTEGER AS month,
           price < 0 AS negative_price
    FROM (SELECT zone_code, ts, reading AS price FROM first_readings WHERE filter_code = 4169)
    JOIN (SELECT zone_code, ts, reading AS wind FROM first_readings WHERE filter_code = 4067) USING (zone_code, ts)
    JOIN (SELECT zone_code, ts, reading AS solar FROM first_readings WHERE filter_code = 4068) USING (zone_code, ts)
    JOIN (SELECT zone_code, ts, reading AS consumption FROM first_readings WHERE filter_code = 410)
    USING (zone_code, ts)
)"""

_TRADES = f"""{FUNDAMENTALS}, trades AS (
    SELECT buy.zone_code, buy.ts::DATE AS date, buy.price AS buy_price, sell.price AS sell_price,
           round(sell.price - buy.price, 9) AS daily_pnl
    FROM fundamentals AS buy JOIN fundamentals AS sell
      ON sell.zone_code = buy.zone_code AND sell.ts = buy.ts + INTERVAL 6 HOUR
    WHERE buy.ts::TIME = TIME '11:00:00'
)"""

FUNDAMENTALS_HOURLY = f"WITH {FUNDAMENTALS} SELECT * FROM fundamentals"

MONTHLY_NEGATIVE_PRICES = f"""WITH {FUNDAMENTALS}
SELECT zone_code, month, strftime(ts, '%b') AS month_name, count(*) AS total_hours,
       {count_where("price < 0")} AS negative_hours, {percent_where("price < 0")} AS negative_pct,
       avg(price) AS avg_price, min(price) AS min_price
FROM fundamentals GROUP BY ALL"""

HOURLY_PRICE_PROFILE = f"""WITH {FUNDAMENTALS}
SELECT zone_code, hour, count(*) AS hours, avg(price) AS avg_price, {percent_where("price < 0")} AS negative_pct
FROM fundamentals GROUP BY ALL"""

FUNDAMENTALS_CORRELATION = f"""WITH {FUNDAMENTALS}, variables AS (
    FROM fundamentals UNPIVOT (amount FOR name IN (price, wind, solar, consumption, net_surplus))
)
SELECT zone_code, a.name AS variable_a, b.name AS variable_b, count(*) AS hours,
       {correlation("a.amount", "b.amount")} AS r
FROM variables AS a JOIN variables AS b USING (zone_code, ts) GROUP BY ALL"""

LOWEST_PRICE_HOURS = f"""WITH {FUNDAMENTALS}
SELECT zone_code, (row_number() OVER (PARTITION BY zone_code ORDER BY price, ts))::INTEGER AS place,
       ts, price, wind, solar
FROM fundamentals QUALIFY place <= 10"""

MONTH_HOUR_HEATMAP = f"""WITH {FUNDAMENTALS}
SELECT zone_code, month, strftime(ts, '%b') AS month_name,
       {", ".join(f"avg(price) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM fundamentals GROUP BY ALL"""

PRICE_REGIME_PROFILE = f"""WITH {FUNDAMENTALS}, graded AS (
    SELECT *, {regime_number("day_price")} AS regime_no
    FROM (SELECT *, avg(price) OVER (PARTITION BY zone_code, ts::DATE) AS day_price FROM fundamentals)
)
SELECT zone_code, regime_no, {regime_label("regime_no")} AS price_regime, count(DISTINCT ts::DATE) AS days,
       count(*) AS hours, avg(price) AS avg_price, avg(wind) AS avg_wind, avg(solar) AS avg_solar,
       avg(consumption) AS avg_consumption
FROM graded WHERE regime_no IS NOT NULL GROUP BY ALL"""

SOLAR_VALLEY_BACKTEST = f"""WITH {_TRADES}
SELECT *, sum(daily_pnl) OVER (PARTITION BY zone_code ORDER BY date) AS cum_pnl, daily_pnl - 1 AS real_pnl,
       abs(daily_pnl) > 10 AS executed
FROM trades"""

SOLAR_VALLEY_SUMMARY = f"""WITH {_TRADES}
SELECT zone_code, count(*) AS days, {count_where("daily_pnl > 0")} AS winning_days,
       {count_where("daily_pnl < 0")} AS losing_days, {percent_where("daily_pnl > 0")} AS win_pct,
       sum(daily_pnl) AS total_pnl, max(daily_pnl) AS best_pnl, min(daily_pnl) AS worst_pnl,
       {count_where("abs(daily_pnl) > 10")} AS trades,
       coalesce(sum(daily_pnl - 1) FILTER (abs(daily_pnl) > 10), 0) AS realistic_pnl
FROM trades GROUP BY ALL"""

FUNDAMENTALS_STUDY = f"""WITH {_TRADES}
SELECT zone_code, count(*) AS hours, {count_where("price < 0")} AS negative_hours,
       {percent_where("price < 0")} AS negative_pct,
       {correlation("wind", "price")} AS wind_corr, {correlation("solar", "price")} AS solar_corr,
       {correlation("consumption", "price")} AS consumption_corr, {correlation("net_surplus", "price")} AS surplus_corr,
       (SELECT count(*) FROM trades WHERE zone_code = fundamentals.zone_code) AS trade_days,
       (SELECT coalesce(sum(daily_pnl), 0) FROM trades WHERE zone_code = fundamentals.zone_code) AS total_pnl
FROM fundamentals GROUP BY zone_code"""
