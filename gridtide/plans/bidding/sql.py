"""DuckDB SQL equivalents of the bidding features and baseline bids, run against the landed tables."""

from gridtide.functions.sql import correlation, count_where, to_market_time, to_utc
from gridtide.plans.intraday.sql import AUCTION_PRICES
from gridtide.plans.landing.sql import (
    CONSUMPTION_HOURS,
    GENERATION_HOURS,
    WEATHER_HOURS,
)

_CALENDAR_AND_WEATHER = f"""hour, month, (isodow({to_market_time("ts")}) - 1)::INTEGER AS dayofweek,
    (dayofweek >= 5)::INTEGER AS is_weekend, temperature_2m, cloudcover, windspeed_10m, shortwave_radiation"""

JOINED_HOURS = f"""{AUCTION_PRICES}, {WEATHER_HOURS}, {GENERATION_HOURS}, {CONSUMPTION_HOURS}, shared_hours AS (
    FROM auction_prices
    JOIN archive_hours USING (market_code, ts, hour, month)
    JOIN generation_hours USING (market_code, ts)
    JOIN consumption_hours USING (market_code, ts, quarter_start)
)"""

_HISTORY = f"""{JOINED_HOURS}, history AS (
    FROM (
        SELECT market_code, ts, price, {_CALENDAR_AND_WEATHER}, renewable, wind, sun, consumption_mwh,
               renewable - consumption_mwh AS net_surplus, re_share,
               lag(price, 24) OVER series AS price_lag24, lag(price, 168) OVER series AS price_lag168
        FROM shared_hours
        WINDOW series AS (PARTITION BY market_code ORDER BY ts))
    WHERE COLUMNS(*) IS NOT NULL
)"""

_TOMORROW = f"""{_HISTORY}, same_hours AS (
    SELECT market_code, hour, list(price ORDER BY ts DESC) AS recent, stddev_samp(price) AS hist_std,
           quantile_cont(price, 0.25) AS hist_q25
    FROM history GROUP BY ALL
), tomorrow AS (
    SELECT market_code, ts, {_CALENDAR_AND_WEATHER}, 15000 + 10 * (0.05 * shortwave_radiation) AS renewable,
           5000::DOUBLE AS wind, 0.05 * shortwave_radiation AS sun,
           if(temperature_2m > 75, 20000, 35000 - 200 * temperature_2m) AS consumption_mwh,
           renewable - consumption_mwh AS net_surplus, if(renewable > 36000, 80, renewable / 450) AS re_share,
           coalesce(recent[1], market_mean) AS price_lag24, coalesce(recent[7], price_lag24) AS price_lag168
    FROM next_day_hours
    LEFT JOIN same_hours USING (market_code, hour)
    LEFT JOIN (SELECT market_code, avg(price) AS market_mean FROM history GROUP BY ALL) USING (market_code)
)"""

BID_FEATURES = f"WITH {_HISTORY} SELECT * FROM history"

BID_FEATURE_CORRELATION = f"""WITH {_HISTORY}
SELECT market_code, feature, count(*) AS hours, {correlation("amount", "price")} AS r
FROM history
UNPIVOT (amount FOR feature IN (re_share, net_surplus, renewable, shortwave_radiation, wind, temperature_2m))
GROUP BY ALL"""

NEXT_DAY_FEATURES = f"WITH {_TOMORROW} SELECT * FROM tomorrow"

NAIVE_BID_REPORT = f"""WITH {_TOMORROW}, bids AS (
    SELECT market_code, ts, hour, price_lag24 AS raw_forecast, hist_std, hist_q25,
           least(0.85::DOUBLE * price_lag24, hist_q25) AS bid
    FROM tomorrow LEFT JOIN same_hours USING (market_code, hour) WHERE price_lag24 IS NOT NULL
), rated AS (
    SELECT bids.*, 100 * {count_where("price >= bid")} / nullif(count(price), 0) AS acceptance_pct
    FROM bids LEFT JOIN history USING (market_code, hour) GROUP BY ALL
)
SELECT * EXCLUDE (bid, acceptance_pct), round_even(raw_forecast, 0)::BIGINT AS price_forecast,
       round_even(if(raw_forecast < hist_std / 2, 0, raw_forecast - hist_std / 2), 0)::BIGINT AS lower_bound,
       round_even(raw_forecast + hist_std / 2, 0)::BIGINT AS upper_bound, round_even(bid, 0)::BIGINT AS recommended_bid,
       acceptance_pct,
       CASE WHEN acceptance_pct >= 85 THEN 'LOW' WHEN acceptance_pct >= 75 THEN 'MED' ELSE 'HIGH' END AS risk
FROM rated"""

# The replayed bids, excluding the columns that depend on model predictions.
REPLAYED_BID_INPUTS = f"""WITH {_HISTORY}, replayed AS (
    SELECT *, {to_market_time("ts")}::DATE AS bid_date, hour({to_market_time("ts")})::INTEGER AS hour,
           bid_date - INTERVAL 3 HOUR AS opening
    FROM weather_entries
    WHERE bid_date = {to_market_time("fetched_at")}::DATE + 1 AND fetch_id IN (
        SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM screened_weather_documents
        WHERE request_kind = 'forecast' AND reason IS NULL GROUP BY market_code, {to_market_time(to_utc("fetched_at"))}::DATE)
    QUALIFY row_number() OVER (PARTITION BY market_code, ts ORDER BY entry_no) = 1
), known AS (
    SELECT bid.market_code, bid.ts, bid_date, bid.hour, avg(price) AS market_mean,
           list(price ORDER BY past.ts DESC) FILTER (past.hour = bid.hour) AS recent
    FROM replayed AS bid JOIN history AS past ON past.market_code = bid.market_code AND past.ts < opening
    WHERE opening > (SELECT list(ts ORDER BY ts)[count(*) * 4 // 5] FROM history)
      AND bid.temperature_2m + bid.cloudcover + bid.windspeed_10m + bid.shortwave_radiation IS NOT NULL
    GROUP BY ALL
)
SELECT market_code, ts, bid_date, hour, coalesce(recent[1], market_mean) AS price_lag24,
       coalesce(recent[7], price_lag24) AS price_lag168, coalesce(len(recent), 0) AS history_hours,
       list_stddev_samp(recent) AS hist_std, list_aggregate(recent, 'quantile_cont', 0.25) AS hist_q25, price AS actual
FROM known LEFT JOIN auction_prices USING (market_code, ts, hour)"""
