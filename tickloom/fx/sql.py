"""What the FX queries return, stated in plain DuckDB SQL over the tables. Tests compare the two."""

from tickloom.volatility.sql import REPORT_HOURS, number

NEW_PRICE = f"""CASE WHEN NOT convert_price THEN price
    ELSE {number("price / nullif(conversion_factor, 0) + spot_mid_rate")} END"""
COMMENT = """CASE WHEN convert_price IS NULL THEN 'ccy_pair not supported'
    WHEN convert_price AND spot_mid_rate IS NULL THEN 'no preceding data for spot rates'
    ELSE '' END"""
ANALYST_COMMENT = """CASE WHEN convert_price IS NULL THEN 'ccy_pair not supported'
    WHEN spot_mid_rate IS NULL THEN 'no preceding data for spot rates' ELSE '' END"""


def build_conversion_ctes(ticks_where: str = "true") -> str:
    """Opens a query with `prices`, `rules`, `spots`, `instants`, `matched` and `converted`."""
    return f"""
WITH RECURSIVE prices AS (
    SELECT * REPLACE ({number("price")} AS price) FROM fx_prices WHERE {ticks_where}),
rules AS (
    SELECT * REPLACE ({number("conversion_factor")} AS conversion_factor) FROM fx_rules),
spots AS (
    SELECT ccy_pair, ts, {number("spot_mid_rate")} AS rate, received_at FROM fx_spots
    WHERE ccy_pair IS NOT NULL AND ts IS NOT NULL AND ({ticks_where})),
instants AS (SELECT ccy_pair, ts, max(rate) AS rate FROM spots GROUP BY ALL),
matched AS (
    SELECT p.*, s.ts AS latest_ts, s.rate AS latest_rate, epoch_us(p.ts) - epoch_us(s.ts) AS age,
        CASE WHEN s.ts >= p.ts - INTERVAL 1 HOUR THEN s.ts END AS spot_ts,
        CASE WHEN s.ts >= p.ts - INTERVAL 1 HOUR THEN s.rate END AS spot_mid_rate
    FROM prices p ASOF LEFT JOIN instants s ON p.ccy_pair = s.ccy_pair AND p.ts >= s.ts),
converted AS (
    SELECT *, {NEW_PRICE} AS new_price, {COMMENT} AS comments
    FROM matched LEFT JOIN rules USING (ccy_pair))
"""


CONVERSION_CTES = build_conversion_ctes()
AMENDMENTS_CTE = f"""amendments AS (
    SELECT * REPLACE ({number("conversion_factor")} AS conversion_factor)
    FROM fx_rule_changes
    WHERE ccy_pair IS NOT NULL AND valid_from IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY ccy_pair, valid_from ORDER BY change_id DESC) = 1)"""
_BARS_CTE = """bars AS (
    SELECT ccy_pair, date_trunc('hour', ts) AS hour_start,
        first(new_price ORDER BY ts, price_id) AS open_price, max(new_price) AS high_price,
        min(new_price) AS low_price, last(new_price ORDER BY ts, price_id) AS close_price,
        count(*) AS price_count
    FROM converted WHERE convert_price IS NOT NULL AND ts IS NOT NULL AND isfinite(new_price)
    GROUP BY 1, 2)"""
PARSED_FEED_CTES = r"""
WITH parts AS (
    SELECT *, regexp_extract(trim(ts_text, ' '),
        '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?)?$',
        ['day', 'h', 'm', 's', 'f']) AS p
    FROM fx_text_prices),
parsed AS (
    SELECT *, CASE WHEN p.day >= '0001' AND p.h < '24' AND p.m < '60' AND p.s < '60'
        THEN try_cast(replace(p.day, '/', '-') AS DATE) + to_hours(('0' || p.h)::INT)
            + to_minutes(('0' || p.m)::INT) + to_seconds(('0' || p.s)::INT)
            + to_microseconds(rpad(p.f, 6, '0')::INT) END AS ts
    FROM parts)
"""

PRICES_BY_DATED_RULES = f"""{CONVERSION_CTES}, {AMENDMENTS_CTE},
dated AS (
    SELECT m.price_id, m.price, m.spot_mid_rate, a.change_id,
        CASE WHEN a.change_id IS NULL THEN r.convert_price
            WHEN a.change_kind = 'upsert' THEN a.convert_price END AS convert_price,
        CASE WHEN a.change_id IS NULL THEN r.conversion_factor
            WHEN a.change_kind = 'upsert' THEN a.conversion_factor END AS conversion_factor
    FROM matched m LEFT JOIN rules r ON m.ccy_pair = r.ccy_pair
    ASOF LEFT JOIN amendments a ON m.ccy_pair = a.ccy_pair AND m.ts >= a.valid_from)
SELECT price_id, change_id, spot_mid_rate, {NEW_PRICE} AS new_price, {COMMENT} AS comments
FROM dated"""

LATE_SPOT_RESTATEMENTS = f"""{CONVERSION_CTES},
on_arrival AS (
    SELECT c.*, s.rate AS first_rate FROM converted c LEFT JOIN spots s
        ON c.ccy_pair = s.ccy_pair AND s.ts BETWEEN c.ts - INTERVAL 1 HOUR AND c.ts
        AND s.received_at <= c.received_at
    WHERE convert_price
    QUALIFY row_number() OVER (PARTITION BY price_id ORDER BY s.ts DESC, rate DESC NULLS LAST) = 1)
SELECT price_id, ccy_pair, ts, first_rate, spot_mid_rate AS final_rate,
    {number("price / nullif(conversion_factor, 0) + first_rate")} AS first_price,
    new_price AS final_price
FROM on_arrival WHERE first_rate IS DISTINCT FROM spot_mid_rate"""

LATEST_SPOTS_OF_ANY_AGE = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, ts, latest_ts AS spot_ts, latest_rate AS spot_mid_rate,
    age AS age_micros
FROM matched"""

TOLERANCE_SWEEP = f"""{CONVERSION_CTES},
limits AS (
    SELECT ccy_pair, unnest([1, 5, 15, 60, 240, 1440]) AS tolerance_minutes
    FROM rules WHERE convert_price),
counts AS (
    SELECT ccy_pair, tolerance_minutes, count(price_id) AS price_count,
        count(latest_rate) FILTER (age <= tolerance_minutes * 60000000::BIGINT) AS matched
    FROM limits LEFT JOIN matched USING (ccy_pair) GROUP BY 1, 2)
SELECT *, matched / nullif(price_count, 0) AS matched_share FROM counts"""

PRECEDING_HOUR_SPOTS = f"""{CONVERSION_CTES}
SELECT price_id, count(rate) AS spot_count, min(rate) AS min_rate, max(rate) AS max_rate,
    avg(rate) AS mean_rate
FROM prices p LEFT JOIN (FROM spots WHERE isfinite(rate)) s
    ON p.ccy_pair = s.ccy_pair AND s.ts BETWEEN p.ts - INTERVAL 1 HOUR AND p.ts
GROUP BY 1"""

OUTCOME_SUMMARY = f"""{CONVERSION_CTES},
outcomes AS (
    SELECT ccy_pair, ts::DATE AS price_date, CASE WHEN convert_price IS NULL THEN 'unsupported'
        WHEN NOT convert_price THEN 'passed' WHEN spot_mid_rate IS NULL THEN 'no_spot'
        WHEN price IS NULL OR coalesce(conversion_factor, 0) = 0 THEN 'bad'
        ELSE 'converted' END AS outcome
    FROM converted)
SELECT CASE grouping(ccy_pair, price_date) WHEN 0 THEN 'pair_day' WHEN 1 THEN 'pair' ELSE 'all'
    END AS grain, ccy_pair, price_date, count(*) AS price_count,
    count(*) FILTER (outcome = 'converted') AS converted,
    count(*) FILTER (outcome = 'passed') AS passed_through,
    count(*) FILTER (outcome = 'no_spot') AS no_spot,
    count(*) FILTER (outcome = 'bad') AS bad_operand,
    count(*) FILTER (outcome = 'unsupported') AS unsupported
FROM outcomes GROUP BY ROLLUP (ccy_pair, price_date)"""

UNSUPPORTED_PAIRS = """
WITH supported AS (SELECT ccy_pair FROM fx_rules WHERE convert_price IS NOT NULL),
volumes AS (
    SELECT ccy_pair, count(*) AS price_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM fx_prices ANTI JOIN supported USING (ccy_pair) WHERE ccy_pair IS NOT NULL GROUP BY 1)
SELECT v.*, EXISTS (FROM fx_rules r WHERE r.ccy_pair = v.ccy_pair) AS has_rule,
    EXISTS (FROM fx_spots s WHERE s.ccy_pair = v.ccy_pair) AS has_spots,
    k.ccy_pair AS probable_pair
FROM volumes v
LEFT JOIN supported k ON k.ccy_pair = upper(regexp_replace(v.ccy_pair, '[^A-Za-z]', '', 'g'))"""

HOURLY_BARS = f"{CONVERSION_CTES}, {_BARS_CTE} FROM bars"

CLOSE_DEVIATIONS = f"""{CONVERSION_CTES}, {_BARS_CTE},
windows AS (
    SELECT e.ccy_pair, e.hour_start, stddev_samp(m.close_price - e.close_price) AS close_stdev
    FROM bars e JOIN bars m ON e.ccy_pair = m.ccy_pair
        AND m.hour_start BETWEEN e.hour_start - INTERVAL 19 HOUR AND e.hour_start
    GROUP BY 1, 2 HAVING count(*) = 20)
SELECT b.ccy_pair, b.hour_start, close_price, close_stdev
FROM bars b ASOF LEFT JOIN windows w ON b.ccy_pair = w.ccy_pair AND b.hour_start >= w.hour_start"""

OUTAGE_IMPACT = f"""{CONVERSION_CTES},
outages AS (
    SELECT ccy_pair, ts AS last_spot_ts,
        lead(ts) OVER (PARTITION BY ccy_pair ORDER BY ts) AS next_spot_ts
    FROM instants QUALIFY next_spot_ts > last_spot_ts + INTERVAL 1 HOUR)
SELECT o.*, epoch_us(next_spot_ts) - epoch_us(last_spot_ts) - 3600000000 AS uncovered_micros,
    count(price_id) AS prices_affected
FROM outages o LEFT JOIN prices p
    ON o.ccy_pair = p.ccy_pair AND p.ts > last_spot_ts + INTERVAL 1 HOUR AND p.ts < next_spot_ts
GROUP BY 1, 2, 3"""

HOURLY_RATES = f"""{CONVERSION_CTES},
finite AS (SELECT ccy_pair, ts, max(rate) FILTER (isfinite(rate)) AS rate FROM spots GROUP BY 1, 2),
spans AS (
    SELECT *, least(ts + INTERVAL 1 HOUR, lead(ts) OVER (PARTITION BY ccy_pair ORDER BY ts)) AS ends
    FROM finite),
grid AS (SELECT ccy_pair, {REPORT_HOURS} AS hour_start FROM rules),
opened AS (
    SELECT g.*, CASE WHEN s.ts >= hour_start - INTERVAL 1 HOUR THEN rate END AS spot_mid_rate
    FROM grid g ASOF LEFT JOIN finite s ON g.ccy_pair = s.ccy_pair AND hour_start >= s.ts),
parts AS (
    SELECT o.*, rate, CASE WHEN rate IS NOT NULL
        THEN epoch_us(least(ends, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(ts, hour_start)) END AS held
    FROM opened o LEFT JOIN spans s
        ON o.ccy_pair = s.ccy_pair AND ends > hour_start AND ts < hour_start + INTERVAL 1 HOUR)
SELECT ccy_pair, hour_start, spot_mid_rate, coalesce(sum(held), 0)::BIGINT AS covered_micros,
    sum(rate * held) / sum(held) AS weighted_rate
FROM parts GROUP BY 1, 2, 3"""

_CLIPPING_PASSES = ", ".join(f"""kept_{done + 1} AS MATERIALIZED (
    SELECT ccy_pair, spot_date, spot_count, rate,
        passes + bool_or(is_out) OVER (PARTITION BY ccy_pair, spot_date)::INT AS passes
    FROM (SELECT *, min(rate) OVER d < max(rate) OVER d
                AND abs(rate - avg(rate) OVER d) > 3 * stddev_samp(rate) OVER d AS is_out
        FROM kept_{done} WINDOW d AS (PARTITION BY ccy_pair, spot_date))
    QUALIFY NOT is_out)""" for done in range(10))
CLIPPED_DAILY_STATS = f"""{CONVERSION_CTES},
kept_0 AS (
    SELECT ccy_pair, ts::DATE AS spot_date, rate, 0 AS passes,
        count(*) OVER (PARTITION BY ccy_pair, ts::DATE) AS spot_count
    FROM spots WHERE isfinite(rate)),
{_CLIPPING_PASSES}
SELECT ccy_pair, spot_date, spot_count, passes AS rounds, count(*) AS kept_count,
    avg(rate) AS mean_rate, stddev_samp(rate) AS rate_stdev
FROM kept_10 GROUP BY 1, 2, 3, 4"""

CROSS_RATE_FALLBACK = f"""{CONVERSION_CTES},
stranded AS (
    SELECT *, ccy_pair[1:3] AS a, ccy_pair[4:6] AS b FROM converted
    WHERE convert_price AND spot_mid_rate IS NULL AND regexp_full_match(ccy_pair, '[A-Z]{{6}}')
        AND 'ORV' NOT IN (ccy_pair[1:3], ccy_pair[4:6])),
legs AS (
    SELECT price_id, ts, unnest([1, 2, 3, 4]) AS leg,
        unnest([a || 'ORV', 'ORV' || a, b || 'ORV', 'ORV' || b]) AS pair
    FROM stranded),
rated AS (
    SELECT price_id, list(CASE WHEN s.ts >= l.ts - INTERVAL 1 HOUR AND isfinite(rate) AND rate > 0
        THEN rate END ORDER BY leg) AS r
    FROM legs l ASOF LEFT JOIN instants s ON l.pair = s.ccy_pair AND l.ts >= s.ts GROUP BY 1)
SELECT price_id, ccy_pair, ts, coalesce(r[1], 1 / r[2]) / coalesce(r[3], 1 / r[4]) AS cross_rate,
    price / nullif(conversion_factor, 0) + cross_rate AS new_price
FROM stranded JOIN rated USING (price_id)"""

EXCHANGE_EDGES_CTES = f"""{CONVERSION_CTES},
latest AS (
    SELECT at_hour, ccy_pair, rate FROM (SELECT {REPORT_HOURS} AS at_hour)
    JOIN instants ON ts BETWEEN at_hour - INTERVAL 1 HOUR AND at_hour
    QUALIFY row_number() OVER (PARTITION BY at_hour, ccy_pair ORDER BY ts DESC) = 1),
usable AS (
    FROM latest WHERE regexp_full_match(ccy_pair, '[A-Z]{{6}}') AND isfinite(rate) AND rate > 0),
steps AS MATERIALIZED (
    SELECT at_hour, x, y, arg_min(factor, preference) AS factor FROM (
        SELECT at_hour, ccy_pair[1:3] AS x, ccy_pair[4:6] AS y, rate AS factor, 1 AS preference
        FROM usable
        UNION ALL SELECT at_hour, ccy_pair[4:6], ccy_pair[1:3], 1 / rate, 2 FROM usable)
    GROUP BY 1, 2, 3)"""

ROUTES_TO_BASE = f"""{EXCHANGE_EDGES_CTES},
walks AS (
    SELECT DISTINCT at_hour, 'ORV' AS currency, 0 AS hops, 'ORV' AS route, 1::DOUBLE AS base_rate
    FROM steps
    UNION ALL
    SELECT s.at_hour, x, hops + 1, x || '>' || min(route), arg_min(factor * base_rate, route)
    FROM walks w JOIN steps s ON w.at_hour = s.at_hour AND w.currency = s.y
    WHERE x <> 'ORV' AND hops < (SELECT count(DISTINCT x) FROM steps) GROUP BY 1, 2, 3)
FROM walks WHERE hops > 0 QUALIFY hops = min(hops) OVER (PARTITION BY at_hour, currency)"""

FEED_TIMES = f"{PARSED_FEED_CTES} SELECT entry_id, ts_text, ts FROM parsed"

QUOTED_SPOTS = f"""
SELECT ccy_pair, ts, {number("spot_mid_rate")} AS spot_mid_rate,
    ts AS timestamp_preceding
FROM fx_spots"""

PRICES_IN_TIME_ORDER = """
SELECT price_id, ts, ccy_pair FROM fx_prices ORDER BY ts NULLS LAST, price_id"""

PRICES_WITH_RULES = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, convert_price, conversion_factor FROM converted"""

PRICES_WITH_SPOTS = (
    f"{CONVERSION_CTES} SELECT price_id, ccy_pair, ts, spot_mid_rate FROM matched"
)

PRICES_WITH_SPOT_TIMES = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, ts, spot_mid_rate, spot_ts AS timestamp_preceding FROM matched"""

FORMULA_PRICES = f"""{CONVERSION_CTES}
SELECT price_id,
    {number("price / nullif(conversion_factor, 0) + spot_mid_rate")} AS formula_price
FROM converted"""

FINAL_PRICES = (
    f"{CONVERSION_CTES} SELECT price_id, convert_price, price, new_price FROM converted"
)

PRICE_COMMENTS = f"{CONVERSION_CTES} SELECT price_id, comments FROM converted"

ANALYST_COMMENTS = (
    f"{CONVERSION_CTES} SELECT price_id, {ANALYST_COMMENT} AS comments FROM converted"
)

UNEXPLAINED_GAPS = f"""{CONVERSION_CTES}
SELECT price_id, ccy_pair, price, conversion_factor, spot_mid_rate
FROM converted WHERE new_price IS NULL AND comments = ''"""

REALISED_COVARIANCES = f"""{CONVERSION_CTES},
marks AS (
    SELECT DISTINCT ccy_pair,
        time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest(range(0, 65, 5))) AS mark
    FROM instants SEMI JOIN rules USING (ccy_pair)),
rated AS (
    SELECT m.*, rate FROM marks m ASOF JOIN instants s ON m.ccy_pair = s.ccy_pair AND mark >= ts
    WHERE CASE WHEN ts >= mark - INTERVAL 1 HOUR THEN rate > 0 AND isfinite(rate) END),
moves AS (
    SELECT a.ccy_pair, a.mark, ln(b.rate / a.rate) AS x FROM rated a
    JOIN rated b ON a.ccy_pair = b.ccy_pair AND b.mark = a.mark + INTERVAL 5 MINUTE)
SELECT mark::DATE AS spot_date, a.ccy_pair AS pair_a, b.ccy_pair AS pair_b, count(*) AS mark_count,
    sum(a.x * b.x) AS covariance,
    covariance / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0) AS correlation
FROM moves a JOIN moves b USING (mark) WHERE a.ccy_pair <= b.ccy_pair GROUP BY 1, 2, 3"""
