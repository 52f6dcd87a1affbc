"""DuckDB SQL equivalents of the day-ahead and intraday reports, run against the landed tables."""

from gridtide.functions.sql import count_where, to_market_time, percent_where, to_utc
from gridtide.sources.sql import DECODED_CONTRACTS

AUCTION_PRICES = f"""auction_prices AS (
    SELECT market_code, ts, hour({to_market_time("ts")})::INTEGER AS hour,
           month({to_market_time("ts")})::INTEGER AS month, price
    FROM (
        SELECT market_code, {to_utc("ts")} AS ts, first(price ORDER BY fetched_at, row_id) AS price
        FROM day_ahead_prices WHERE isfinite(price) GROUP BY ALL)
)"""

MARKET_SPREADS = f"""{AUCTION_PRICES}, {DECODED_CONTRACTS}, spreads AS (
    SELECT market_code, ts, hour, month, price AS day_ahead_price, intraday_price, intraday_price - price AS spread
    FROM auction_prices JOIN (
        SELECT market_code, ts, first(weighted_avg_price ORDER BY fetched_at, row_id) AS intraday_price
        FROM decoded_contracts WHERE isfinite(weighted_avg_price) GROUP BY ALL
    ) USING (market_code, ts)
)"""


def _histogram_sql(table: str, value_col: str) -> str:
    return f"""ranges AS (
    SELECT market_code, min({value_col}) - if(min({value_col}) = max({value_col}), 0.5, 0) AS low,
           max({value_col}) + if(min({value_col}) = max({value_col}), 0.5, 0) AS high
    FROM {table} GROUP BY ALL
), counts AS (
    SELECT market_code, least(floor(round(80 * ({value_col} - low) / (high - low), 9)), 79)::INTEGER AS bin_no,
           count(*) AS hours
    FROM {table} JOIN ranges USING (market_code) GROUP BY ALL
)
SELECT market_code, bin_no, low + (high - low) * bin_no / 80 AS lower_edge,
       low + (high - low) * (bin_no + 1) / 80 AS upper_edge, coalesce(hours, 0) AS hours
FROM (SELECT *, unnest(range(80))::INTEGER AS bin_no FROM ranges) LEFT JOIN counts USING (market_code, bin_no)"""


DAY_AHEAD_SUMMARY = f"""WITH {AUCTION_PRICES}
SELECT market_code, count(*) AS hours, min(ts) AS first_ts, max(ts) AS last_ts, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, {count_where("price = 0")} AS zero_hours,
       {count_where("price < 0")} AS negative_hours
FROM auction_prices GROUP BY ALL"""

DAY_AHEAD_HOURLY_PROFILE = f"""WITH {AUCTION_PRICES}
SELECT market_code, hour, count(*) AS hours, avg(price) AS avg_price FROM auction_prices GROUP BY ALL"""

DAY_AHEAD_MONTHLY_PROFILE = f"""WITH {AUCTION_PRICES}
SELECT market_code, month, strftime({to_market_time("ts")}, '%b') AS month_name, count(*) AS hours, avg(price) AS avg_price
FROM auction_prices GROUP BY ALL"""

SEASONAL_HOUR_PROFILE = f"""WITH {AUCTION_PRICES}
SELECT market_code, hour,
       avg(price) FILTER (month IN (12, 1, 2)) AS winter, avg(price) FILTER (month IN (3, 4, 5)) AS spring,
       avg(price) FILTER (month IN (6, 7, 8)) AS summer, avg(price) FILTER (month IN (9, 10, 11)) AS autumn
FROM auction_prices GROUP BY ALL"""

HOURLY_BID_GUIDE = f"""WITH {AUCTION_PRICES}
SELECT market_code, hour, count(*) AS hours, avg(price) AS avg_price, stddev_samp(price) AS std_price,
       min(price) AS min_price, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.75) AS q75,
       max(price) AS max_price
FROM auction_prices GROUP BY ALL"""

DAY_AHEAD_HISTOGRAM = (
    f"WITH {AUCTION_PRICES}, {_histogram_sql('auction_prices', 'price')}"
)

INTRADAY_SPREAD_HOURS = f"""WITH {MARKET_SPREADS}
SELECT *, CASE sign(spread) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'zero' END AS direction FROM spreads"""

INTRADAY_SPREAD_PROFILE = f"""WITH {MARKET_SPREADS}
SELECT market_code, hour, count(*) AS hours, avg(spread) AS avg_spread,
       {count_where("spread > 0")} AS positive_hours, {count_where("spread < 0")} AS negative_hours
FROM spreads GROUP BY ALL"""

INTRADAY_SPREAD_HISTOGRAM = (
    f"WITH {MARKET_SPREADS}, {_histogram_sql('spreads', 'spread')}"
)

INTRADAY_MARKET_STUDY = f"""WITH {MARKET_SPREADS}
SELECT market_code, count(*) AS hours, avg(day_ahead_price) AS avg_day_ahead, avg(intraday_price) AS avg_intraday,
       avg(spread) AS avg_spread, {percent_where("spread > 0")} AS positive_pct,
       {percent_where("spread < 0")} AS negative_pct
FROM spreads GROUP BY ALL"""
