"""Reference DuckDB SQL that tests compare with the final output of the streaming jobs."""

from tickloom.fx.sql import CONVERSION_CTES, build_conversion_ctes
from tickloom.volatility.sql import (
    DEVIATIONS,
    FINITE,
    HAS_KEY,
    IS_TIMELY,
    ON_THE_HOUR,
    hourly,
)

_TIMELY_CONVERSION = build_conversion_ctes(
    "ts IS NULL OR received_at <= ts + INTERVAL 2 HOUR"
)

TIMELY_HOURLY_DEVIATIONS = f"""
SELECT security_id, snap_time, {DEVIATIONS}
FROM {hourly(f"(FROM price_snaps WHERE {IS_TIMELY})")}"""

TIMELY_CONVERTED_PRICES = f"""{_TIMELY_CONVERSION}
SELECT price_id, ts, ccy_pair, price, spot_mid_rate, new_price, comments FROM converted"""

INGEST_STATUSES = f"""
SELECT snap_id, security_id, snap_time, {FINITE},
    CASE WHEN NOT ({HAS_KEY}) THEN 'no_key' WHEN NOT {ON_THE_HOUR} THEN 'off_hour'
        WHEN NOT {IS_TIMELY} THEN 'late'
        WHEN row_number() OVER (
            PARTITION BY security_id, snap_time ORDER BY received_at, snap_id) > 1 THEN 'repeated'
        ELSE 'accepted' END AS status
FROM price_snaps"""

GAP_ALERTS = f"""
SELECT security_id, snap_time AS last_seen,
    lead(snap_time) OVER (PARTITION BY security_id ORDER BY snap_time) AS resumed_at,
    epoch_us(coalesce(resumed_at, max(snap_time) OVER ())) - epoch_us(snap_time) AS silent_micros
FROM (SELECT DISTINCT security_id, snap_time FROM price_snaps WHERE {HAS_KEY} AND {IS_TIMELY})
QUALIFY silent_micros > 3600000000"""

LATEST_SPOTS = f"""{CONVERSION_CTES}
SELECT ccy_pair, ts, rate AS spot_mid_rate, count(*) OVER (PARTITION BY ccy_pair) AS spot_count
FROM spots
QUALIFY row_number() OVER (PARTITION BY ccy_pair ORDER BY ts DESC, rate DESC NULLS LAST) = 1"""

SLIDING_SPOT_STATS = f"""{_TIMELY_CONVERSION}
SELECT ccy_pair, period_start, count(*) AS spot_count, min(rate) AS min_rate,
    max(rate) AS max_rate, avg(rate) AS mean_rate, stddev_samp(rate) AS rate_stdev
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS period_start
    FROM (SELECT DISTINCT ccy_pair, ts, rate FROM spots WHERE isfinite(rate)))
GROUP BY 1, 2"""

SPOT_COVERAGE = f"""{_TIMELY_CONVERSION},
marked AS (
    SELECT ccy_pair, ts, count(*) AS n,
        ts > lag(ts) OVER (PARTITION BY ccy_pair ORDER BY ts) + INTERVAL 1 HOUR AS opens
    FROM spots GROUP BY 1, 2)
SELECT ccy_pair, min(ts) AS covered_from, max(ts) + INTERVAL 1 HOUR AS covered_to,
    sum(n)::BIGINT AS spot_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ccy_pair ORDER BY ts) AS period
    FROM marked)
GROUP BY ccy_pair, period"""
