"""DuckDB SQL equivalents of the cross-border reports, run against the landed tables."""

from gridtide.functions.sql import correlation, count_where, percent_where
from gridtide.plans.fundamentals.sql import FUNDAMENTALS_HOURLY
from gridtide.plans.zones.sql import HOURLY_PRICES

_ALIGNED = f"""{HOURLY_PRICES}, aligned AS (
    SELECT * FROM hourly_prices JOIN bidding_zones USING (zone_code)
    QUALIFY count(*) OVER (PARTITION BY coupling_code, ts) = count(DISTINCT zone_code) OVER (PARTITION BY coupling_code)
)"""

_SPREADS = f"""{_ALIGNED}, spreads AS (
    SELECT other.zone_code, coupling_code, ts, hub.zone_code AS hub_code, other.price, hub.price AS hub_price,
           round(other.price - hub.price, 9) AS spread,
           CASE WHEN spread < -5 THEN -spread * 100 ELSE 0 END AS theoretical_pnl,
           CASE WHEN spread < -30 THEN -spread * 30 ELSE 0 END AS realistic_pnl
    FROM aligned AS other JOIN aligned AS hub USING (coupling_code, ts)
    WHERE hub.zone_rank = 1 AND other.zone_rank != 1
)"""

_REDUCTION = "100 * (1 - sum(realistic_pnl) / nullif(sum(theoretical_pnl), 0))"

ZONE_ALIGNED_HOURS = f"""WITH {_ALIGNED}
SELECT coupling_code, ts, count(*) AS zones,
       {", ".join(f"max(price) FILTER (zone_rank = {rank}) AS price_{rank}" for rank in range(1, 7))}
FROM aligned GROUP BY ALL"""

ZONE_PRICE_STATISTICS = f"""WITH {_ALIGNED}
SELECT zone_code, zone_name, coupling_code, count(*) AS hours, avg(price) AS avg_price,
       stddev_samp(price) AS std_price, min(price) AS min_price, quantile_cont(price, 0.25) AS q25,
       quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75, max(price) AS max_price,
       {count_where("price < 0")} AS negative_hours, {percent_where("price < 0")} AS negative_pct
FROM aligned GROUP BY ALL"""

ZONE_CORRELATION_MATRIX = f"""WITH {_ALIGNED}
SELECT coupling_code, a.zone_code AS zone_a, b.zone_code AS zone_b, count(*) AS hours,
       {correlation("a.price", "b.price")} AS r
FROM aligned AS a JOIN aligned AS b USING (coupling_code, ts) GROUP BY ALL"""

HUB_SPREAD_STATES = f"""WITH {_SPREADS}
SELECT zone_code, ts, hub_code, price, hub_price, spread,
       CASE WHEN spread > 5 THEN 'from_hub' WHEN spread < -5 THEN 'to_hub' ELSE 'none' END AS state
FROM spreads"""

ARBITRAGE_WINDOW_STATS = f"""WITH {_SPREADS}
SELECT zone_code, hub_code, count(*) AS hours, avg(spread) AS avg_spread, max(abs(spread)) AS max_abs_spread,
       {percent_where("spread > 5")} AS from_hub_pct, {percent_where("spread < -5")} AS to_hub_pct,
       {percent_where("abs(spread) <= 5")} AS idle_pct
FROM spreads GROUP BY ALL"""

CROSS_BORDER_PNL = f"""WITH {_SPREADS}
SELECT zone_code, ts, spread, theoretical_pnl, realistic_pnl,
       sum(theoretical_pnl) OVER series AS theoretical_cum, sum(realistic_pnl) OVER series AS realistic_cum
FROM spreads WINDOW series AS (PARTITION BY zone_code ORDER BY ts)"""

CROSS_BORDER_DAILY_PNL = f"""WITH {_SPREADS}
SELECT zone_code, date, count(spread) AS hours, {count_where("spread < -30")} AS trades,
       coalesce(sum(realistic_pnl), 0) AS realistic_pnl
FROM (
    SELECT zone_code, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM spreads GROUP BY zone_code)
LEFT JOIN (SELECT *, ts::DATE AS date FROM spreads) USING (zone_code, date)
GROUP BY ALL"""

CROSS_BORDER_SUMMARY = f"""WITH {_SPREADS}
SELECT zone_code, 'theoretical' AS scenario, {count_where("spread < -5")} AS trades, count(DISTINCT ts::DATE) AS days,
       sum(theoretical_pnl) AS total_pnl, total_pnl / days AS daily_avg_pnl, NULL AS reduction_pct
FROM spreads GROUP BY zone_code
UNION ALL
SELECT zone_code, 'realistic', {count_where("spread < -30")}, count(DISTINCT ts::DATE) AS days,
       sum(realistic_pnl) AS total_pnl, total_pnl / days, {_REDUCTION}
FROM spreads GROUP BY zone_code"""

CROSS_BORDER_NET_LEDGER = f"""WITH {_SPREADS}
SELECT row_number() OVER book AS trade_no, zone_code, ts, spread, (-spread - 30) * 30 AS net_pnl,
       sum(net_pnl) OVER book AS book_pnl
FROM spreads WHERE spread < -30 WINDOW book AS (ORDER BY ts, zone_code)"""

_FINDINGS = f"""count(*) AS hours, avg(spread) AS avg_spread, {correlation("price", "hub_price")} AS hub_corr,
    {percent_where("spread < -5")} AS trade_pct, sum(theoretical_pnl) AS theoretical_pnl,
    sum(realistic_pnl) AS realistic_pnl, {_REDUCTION} AS reduction_pct"""

CROSS_BORDER_STUDY = f"""WITH {_SPREADS}
SELECT zone_code, coupling_code, {_FINDINGS} FROM spreads GROUP BY zone_code, coupling_code"""

CROSS_BORDER_MONTHLY_FINDINGS = f"""WITH {_SPREADS}
SELECT zone_code, coupling_code, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, {_FINDINGS}
FROM spreads GROUP BY zone_code, coupling_code, year, month"""

SPREAD_FEATURES = f"""WITH {_SPREADS}
SELECT now.zone_code, now.ts, now.hub_code, now.spread, one_day.spread AS spread_lag24,
       coalesce(two_days.spread, one_day.spread) AS spread_lag48,
       coalesce(one_week.spread, one_day.spread) AS spread_lag168,
       wind, solar, consumption, net_surplus, hub.hour, hub.month, (isodow(now.ts) - 1)::INTEGER AS dayofweek
FROM spreads AS now
JOIN ({FUNDAMENTALS_HOURLY}) AS hub ON hub.zone_code = now.hub_code AND hub.ts = now.ts
JOIN spreads AS one_day ON one_day.zone_code = now.zone_code AND one_day.ts = now.ts - INTERVAL 24 HOUR
LEFT JOIN spreads AS two_days ON two_days.zone_code = now.zone_code AND two_days.ts = now.ts - INTERVAL 48 HOUR
LEFT JOIN spreads AS one_week ON one_week.zone_code = now.zone_code AND one_week.ts = now.ts - INTERVAL 168 HOUR"""
