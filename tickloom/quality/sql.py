"""What the data checks return, stated in plain DuckDB SQL. Tests compare the two."""

from tickloom.fx.sql import CONVERSION_CTES, EXCHANGE_EDGES_CTES
from tickloom.plans.sql import RULE_LINE_VALIDATION
from tickloom.volatility.sql import (
    HAS_KEY,
    SECURITY_WINDOW_SPEC,
    ON_THE_HOUR,
    QUOTES,
    format_per_price,
    hourly,
)


def _key_profile_sql(table: str, *key: str) -> str:
    is_whole = " AND ".join(f"{name} IS NOT NULL" for name in key)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
    (SELECT count(*) FROM {table} WHERE NOT ({is_whole})) AS null_key_rows,
    count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
    count(*) = (SELECT count(*) FROM {table}) AS is_unique
FROM (SELECT count(*) AS n FROM {table} WHERE {is_whole} GROUP BY {", ".join(key)})"""


def _matching_price_columns_sql(test: str) -> str:
    names = format_per_price(f"CASE WHEN {test} THEN '{{0}}' END")
    return f"concat_ws(',', {names})"


_INPUT_CHECKS = {
    "rule_no_flag": "fx_rules WHERE convert_price IS NULL",
    "rule_bad_factor": """fx_rules
        WHERE convert_price AND (coalesce(conversion_factor, 0) = 0 OR isnan(conversion_factor))""",
    "price_no_key": "fx_prices WHERE ccy_pair IS NULL OR ts IS NULL",
    "price_no_value": "fx_prices WHERE price IS NULL OR isnan(price)",
    "price_no_rule": "fx_prices ANTI JOIN fx_rules USING (ccy_pair) WHERE ccy_pair IS NOT NULL",
    "spot_no_key": "fx_spots WHERE ccy_pair IS NULL OR ts IS NULL",
    "spot_bad_rate": "fx_spots WHERE (isfinite(spot_mid_rate) AND spot_mid_rate > 0) IS NOT TRUE",
    "snap_no_key": f"price_snaps WHERE NOT ({HAS_KEY})",
    "snap_off_hour": f"price_snaps WHERE NOT {ON_THE_HOUR}",
    "snap_bad_price": """price_snaps
        WHERE (isfinite(bid) AND isfinite(mid) AND isfinite(ask)) IS NOT TRUE""",
}
INPUT_CHECK_RESULTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations, count(*) > 0 AS failed FROM {rows}"
    for name, rows in _INPUT_CHECKS.items()
)

KEY_UNIQUENESS = " UNION ALL ".join(
    [
        _key_profile_sql("fx_rules", "ccy_pair"),
        _key_profile_sql("fx_prices", "ccy_pair", "ts"),
        _key_profile_sql("fx_spots", "ccy_pair", "ts"),
        _key_profile_sql("price_snaps", "security_id", "snap_time"),
    ]
)

ROW_ID_UNIQUENESS = " UNION ALL ".join(
    [
        _key_profile_sql("fx_prices", "price_id"),
        _key_profile_sql("price_snaps", "snap_id"),
        _key_profile_sql("snap_corrections", "correction_id"),
        _key_profile_sql("stdev_requests", "request_id"),
    ]
)

DUPLICATE_RULE_IMPACT = f"""
SELECT *, (row_count - 1) * (SELECT count(*) FROM fx_prices p WHERE p.ccy_pair = r.ccy_pair)
    AS surplus_prices
FROM (SELECT file_name, ccy_pair, count(*) AS row_count FROM ({RULE_LINE_VALIDATION})
    WHERE ccy_pair IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) r"""

DUPLICATE_PRICES = """
SELECT price_id, row_number() OVER same AS occurrence, min(price_id) OVER same AS first_price_id
FROM fx_prices WINDOW same AS (PARTITION BY ccy_pair, ts, price ORDER BY price_id)
QUALIFY occurrence > 1"""

PASSTHROUGH_VIOLATIONS = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, price, new_price FROM converted
WHERE NOT convert_price AND (new_price = price) IS NOT TRUE"""

UNSUPPORTED_VIOLATIONS = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, new_price, comments FROM converted
WHERE convert_price IS NULL AND new_price IS NOT NULL"""

CONVERSION_CHECK_RESULTS = f"""
SELECT EXISTS ({PASSTHROUGH_VIOLATIONS}) AS breaks_passthrough,
    EXISTS ({UNSUPPORTED_VIOLATIONS}) AS breaks_unsupported,
    EXISTS ({CONVERSION_CTES} FROM converted
        WHERE convert_price AND spot_mid_rate IS NULL AND new_price IS NOT NULL
    ) AS breaks_no_spot"""

DUPLICATE_SNAPSHOTS = f"""
SELECT snap_id, security_id, snap_time, row_number() OVER same AS occurrence,
    first(snap_id) OVER same AS first_snap_id,
    [bid, mid, ask] IS NOT DISTINCT FROM first([bid, mid, ask]) OVER same AS same_prices
FROM {QUOTES} WINDOW same AS (PARTITION BY security_id, snap_time ORDER BY snap_id)
QUALIFY occurrence > 1"""

NON_INCREASING_TIMES = f"""
SELECT snap_id, security_id, snap_time, lag(snap_id) OVER delivery AS previous_snap_id,
    lag(snap_time) OVER delivery AS previous_time,
    CASE WHEN snap_time = previous_time THEN 'repeated' ELSE 'backwards' END AS problem
FROM {QUOTES} WINDOW delivery AS (PARTITION BY security_id ORDER BY snap_id)
QUALIFY snap_time <= previous_time"""

SPARSE_DEVIATIONS = f"""
SELECT security_id, price_column, snap_time,
    count(*) OVER (PARTITION BY security_id, price_column) AS valued_hours
FROM (SELECT *, unnest(['bid', 'mid', 'ask']) AS price_column,
        unnest([bid_stdev, mid_stdev, ask_stdev]) AS deviation FROM {hourly()})
WHERE deviation IS NOT NULL QUALIFY valued_hours < 20"""

NEGATIVE_PRICES = f"""
SELECT snap_id, security_id, snap_time, {_matching_price_columns_sql("{0} < 0")} AS negative_columns
FROM price_snaps WHERE least(bid, mid, ask) < 0"""

QUOTE_PROBLEMS = f"""
FROM (
    SELECT snap_id, unnest(['missing', 'infinite', 'negative', 'crossed']) AS problem,
        security_id, snap_time, unnest([
            {_matching_price_columns_sql("{0} IS NULL OR isnan({0})")}, {_matching_price_columns_sql("isinf({0})")},
            {_matching_price_columns_sql("{0} < 0")},
            CASE WHEN isfinite(bid) AND isfinite(ask) AND bid > ask THEN 'bid,ask' END
        ]) AS price_columns
    FROM price_snaps)
WHERE price_columns <> ''"""

STALE_QUOTE_RUNS = f"""
SELECT security_id, min(snap_time) AS first_time, max(snap_time) AS last_time,
    count(*) AS snap_count, min(mid) AS mid
FROM (
    SELECT *, count_if(continues IS NOT TRUE) OVER ({SECURITY_WINDOW_SPEC}) AS stretch FROM (
        SELECT *, isfinite(mid) AND mid = lag(mid) OVER ({SECURITY_WINDOW_SPEC})
            AND snap_time = lag(snap_time) OVER ({SECURITY_WINDOW_SPEC}) + INTERVAL 1 HOUR AS continues
        FROM {QUOTES}))
GROUP BY security_id, stretch HAVING count(*) >= 20"""

CONFLICTING_SPOTS = f"""{CONVERSION_CTES}
SELECT *, (SELECT count(*) FROM matched m WHERE m.ccy_pair = c.ccy_pair AND m.spot_ts = c.ts)
    AS prices_affected
FROM (SELECT ccy_pair, ts, count(*) AS spot_rows,
        count(DISTINCT rate) + bool_or(rate IS NULL)::INT AS distinct_rates,
        min(rate) AS min_rate, max(rate) AS max_rate
    FROM spots GROUP BY 1, 2) c
WHERE distinct_rates > 1"""

SPOT_SPIKES = f"""{CONVERSION_CTES},
sound AS (
    SELECT ccy_pair, ts, max(rate) AS spot_mid_rate FROM spots
    WHERE isfinite(rate) AND rate > 0 GROUP BY 1, 2),
flanked AS (
    SELECT *, lag(spot_mid_rate) OVER w AS previous_rate, lead(spot_mid_rate) OVER w AS next_rate
    FROM sound WINDOW w AS (PARTITION BY ccy_pair ORDER BY ts)
    QUALIFY lag(ts) OVER w >= ts - INTERVAL 1 HOUR AND lead(ts) OVER w <= ts + INTERVAL 1 HOUR)
SELECT *, CASE WHEN spot_mid_rate > 1.02 * greatest(previous_rate, next_rate) THEN 'up'
    WHEN spot_mid_rate < 0.98 * least(previous_rate, next_rate) THEN 'down' END AS direction
FROM flanked WHERE direction IS NOT NULL"""

IMPLAUSIBLE_PRICES = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, ts, spot_mid_rate, new_price, new_price / spot_mid_rate - 1 AS gap
FROM converted WHERE isfinite(spot_mid_rate) AND spot_mid_rate > 0 AND abs(gap) > 0.2"""

TRIANGLE_BREAKS = f"""{EXCHANGE_EDGES_CTES}
SELECT u.at_hour, ccy_pair, rate AS spot_mid_rate, a.factor / b.factor AS implied_rate,
    rate / implied_rate - 1 AS gap
FROM usable u
JOIN steps a ON a.at_hour = u.at_hour AND a.x = ccy_pair[1:3] AND a.y = 'ORV'
JOIN steps b ON b.at_hour = u.at_hour AND b.x = ccy_pair[4:6] AND b.y = 'ORV'
WHERE abs(gap) > 0.02"""

FEED_DELAYS = """
WITH arrivals AS (
    SELECT 'fx_prices' AS table_name, received_at, ts FROM fx_prices
    UNION ALL SELECT 'fx_spots', received_at, ts FROM fx_spots
    UNION ALL SELECT 'price_snaps', received_at, snap_time FROM price_snaps)
SELECT table_name, received_at::DATE AS day, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 600000000) AS prompt,
    count(*) FILTER (delay BETWEEN 600000001 AND 7200000000) AS delayed,
    count(*) FILTER (delay > 7200000000) AS late, max(delay) AS max_delay_micros
FROM (SELECT *, epoch_us(received_at) - epoch_us(ts) AS delay FROM arrivals WHERE ts IS NOT NULL)
GROUP BY 1, 2"""
