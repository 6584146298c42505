"""What the snapshot queries return, stated in plain DuckDB SQL. Tests compare the two."""

START = "TIMESTAMP '2021-11-20 00:00:00'"
END = "TIMESTAMP '2021-11-23 09:00:00'"
REPORT_HOURS = f"unnest(generate_series({START}, {END}, INTERVAL 1 HOUR))"
HAS_KEY = "security_id IS NOT NULL AND snap_time IS NOT NULL"
IS_TIMELY = "received_at <= snap_time + INTERVAL 2 HOUR"
ON_THE_HOUR = "snap_time = date_trunc('hour', snap_time)"
DEVIATIONS = "bid_stdev, mid_stdev, ask_stdev"
SECURITY_WINDOW_SPEC = "PARTITION BY security_id ORDER BY snap_time, snap_id"


def format_per_price(template: str) -> str:
    """The template for bid, mid and ask in turn, each taking the place of `{0}`."""
    return ", ".join(template.format(name) for name in ("bid", "mid", "ask"))


def number(value: str) -> str:
    """The value, with NaN as null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


WITHOUT_NAN = format_per_price(number("{0}") + " AS {0}")
FINITE = format_per_price("CASE WHEN isfinite({0}) THEN {0} END AS {0}")
QUOTES = f"(SELECT snap_id, security_id, snap_time, {WITHOUT_NAN} FROM price_snaps WHERE {HAS_KEY})"


def windows(source: str = "price_snaps", length: int = 20) -> str:
    """A subquery of every snapshot with the window that ends on it, listed out in full."""
    lists = format_per_price("list({0}) OVER recent AS {0}s")
    deviations = format_per_price(
        f"CASE WHEN links = {length - 1} AND list_count({{0}}s) = {length} "
        "THEN list_stddev_samp([x - {0} FOR x IN {0}s]) END AS {0}_stdev"
    )
    return f"""(
    SELECT snap_id, security_id, snap_time, bid, mid, ask, linked, {deviations},
        CASE WHEN mid_stdev IS NOT NULL THEN list_avg(mids) END AS mid_mean,
        CASE WHEN mid_stdev IS NOT NULL THEN ids END AS mid_ids,
        CASE WHEN mid_stdev IS NOT NULL THEN snap_time END AS mid_end
    FROM (
        SELECT *, {lists}, list(snap_id) OVER recent AS ids,
            count_if(linked) OVER ({SECURITY_WINDOW_SPEC} ROWS {length - 2} PRECEDING) AS links
        FROM (
            SELECT snap_id, security_id, snap_time, {FINITE}, coalesce(
                lag(snap_time) OVER ({SECURITY_WINDOW_SPEC}) = snap_time - INTERVAL 1 HOUR, false) AS linked
            FROM {source} WHERE {HAS_KEY})
        WINDOW recent AS ({SECURITY_WINDOW_SPEC} ROWS {length - 1} PRECEDING)))"""


def carried(source: str = "price_snaps") -> str:
    """A subquery of every snapshot with its security's latest windows so far."""
    latest = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER ({SECURITY_WINDOW_SPEC}) AS {name}"
        for name in ("bid_stdev", "mid_stdev", "ask_stdev", "mid_ids", "mid_end")
    )
    return f"(SELECT * REPLACE ({latest}) FROM {windows(source)})"


def last_rows_sql(source: str, count: int = 1) -> str:
    """A subquery of each security's last rows."""
    return f"""(FROM {source} QUALIFY row_number() OVER (
        PARTITION BY security_id ORDER BY snap_time DESC, snap_id DESC) <= {count})"""


def hourly(source: str = "price_snaps", start: str = START) -> str:
    """A subquery of every security and hour with the latest windows at that hour's anchor."""
    return f"""(
    SELECT g.security_id, g.hour AS snap_time, {DEVIATIONS}, mid_ids, mid_end
    FROM (SELECT security_id, unnest(generate_series({start}, {END}, INTERVAL 1 HOUR)) AS hour
        FROM (SELECT DISTINCT security_id FROM {source} WHERE {HAS_KEY})) g
    ASOF LEFT JOIN (FROM {carried(source)} WHERE {ON_THE_HOUR} OR snap_time < {start}) a
        ON g.security_id = a.security_id AND g.hour >= a.snap_time)"""


_REQUESTED_HOUR = "TIMESTAMP '2021-11-24 06:00:00'"
_UP_TO_REQUESTED_HOUR = f"(FROM price_snaps WHERE snap_time <= {_REQUESTED_HOUR})"
_BEFORE_RANGE = f"(FROM {QUOTES} WHERE snap_time < {START})"

SECURITIES = f"SELECT DISTINCT security_id FROM {QUOTES}"

DEVIATIONS_AT_HOUR = f"""
SELECT security_id, {_REQUESTED_HOUR} AS snap_time, {DEVIATIONS}
FROM ({SECURITIES}) LEFT JOIN {last_rows_sql(carried(_UP_TO_REQUESTED_HOUR))} USING (security_id)"""

WATCHED_DEVIATIONS = f"""
SELECT security_id, snap_time, {DEVIATIONS} FROM {hourly()}
WHERE security_id = 'id_44' ORDER BY snap_time LIMIT 50"""

SNAPSHOT_DEVIATIONS = (
    f"SELECT snap_id, security_id, snap_time, {DEVIATIONS} FROM {windows()}"
)

REQUESTED_DEVIATIONS = f"""
SELECT request_id, r.security_id, wanted_time, {DEVIATIONS}
FROM (SELECT DISTINCT * FROM stdev_requests) r
ASOF LEFT JOIN {carried()} c ON r.security_id = c.security_id AND wanted_time >= snap_time"""

# Each request gets its own copy of the history it saw, under its id in place of the security's.
_VISIBLE_AT_REQUEST = """(
    SELECT s.* REPLACE (request_id AS security_id)
    FROM (SELECT DISTINCT * FROM stdev_requests) r JOIN price_snaps s
    ON r.security_id = s.security_id AND received_at <= asked_at AND snap_time <= wanted_time)"""
POINT_IN_TIME_MID_DEVIATIONS = f"""
SELECT request_id, mid_end AS window_end, mid_ids AS snap_ids, mid_stdev
FROM (SELECT DISTINCT request_id FROM stdev_requests)
LEFT JOIN {last_rows_sql(f"(FROM {windows(_VISIBLE_AT_REQUEST)} WHERE mid_stdev IS NOT NULL)")}
    ON request_id = security_id"""

CONTIGUOUS_RUNS = f"""
SELECT *, (count_if(contiguity_broken) OVER ({SECURITY_WINDOW_SPEC}))::BIGINT AS sequence_id FROM (
    SELECT snap_id, security_id, snap_time,
        epoch_us(snap_time) - epoch_us(lag(snap_time) OVER ({SECURITY_WINDOW_SPEC})) AS gap_micros,
        coalesce(gap_micros <> 3600000000, false) AS contiguity_broken
    FROM {QUOTES})"""

FILLED_PRICES = f"""
SELECT * EXCLUDE (own), (list_count([bid, mid, ask]) - own)::INT AS filled_columns FROM (
    SELECT snap_id, security_id, snap_time, list_count([bid, mid, ask]) AS own,
        {format_per_price("last_value({0} IGNORE NULLS) OVER so_far AS {0}")}
    FROM {QUOTES} WINDOW so_far AS ({SECURITY_WINDOW_SPEC}))"""

OPENING_PRICES = f"""
SELECT security_id, snap_id, snap_time, bid, mid, ask FROM {last_rows_sql(_BEFORE_RANGE)}"""

SNAPSHOTS_IN_RANGE = f"FROM {QUOTES} WHERE snap_time BETWEEN {START} AND {END}"

SECURITY_HOURS = f"SELECT security_id, {REPORT_HOURS} AS snap_time FROM ({SECURITIES})"

_LAST_ON_EACH_HOUR = f"""({SNAPSHOTS_IN_RANGE} AND {ON_THE_HOUR}
    QUALIFY snap_id = max(snap_id) OVER (PARTITION BY security_id, snap_time))"""

HOURLY_PRICES = f"""
SELECT g.security_id, g.snap_time,
    {format_per_price("arg_max({0}, u.snap_time) FILTER ({0} IS NOT NULL) AS {0}")},
    coalesce(max(u.snap_time) = g.snap_time, false) AS observed
FROM ({SECURITY_HOURS}) g
LEFT JOIN (FROM {_LAST_ON_EACH_HOUR} UNION ALL BY NAME FROM ({OPENING_PRICES})) u
    ON g.security_id = u.security_id AND u.snap_time <= g.snap_time
GROUP BY 1, 2"""

RUN_SPANS = f"""
SELECT security_id, sequence_id, min(snap_time) AS first_time, max(snap_time) AS last_time,
    count(*) AS snap_count
FROM ({CONTIGUOUS_RUNS}) GROUP BY 1, 2"""

HISTORY_COVERAGE = f"""
WITH runs AS (
    SELECT security_id, count(*) AS run_count, max(snap_count) AS longest_run
    FROM ({RUN_SPANS}) GROUP BY 1),
totals AS (
    SELECT security_id, count(*) AS snap_count, min(snap_time) AS first_time,
        max(snap_time) AS last_time, count(DISTINCT snap_time) FILTER ({ON_THE_HOUR}) AS filled,
        count(*) FILTER (NOT {ON_THE_HOUR}) AS off_hour_rows, count(mid_stdev) AS mid_windows
    FROM {windows()} GROUP BY 1)
SELECT security_id, snap_count, first_time, last_time, run_count, longest_run,
    len([h FOR h IN generate_series(date_trunc('hour', first_time), last_time, INTERVAL 1 HOUR)
        IF h >= first_time]) - filled AS missing_hours,
    off_hour_rows, mid_windows
FROM totals JOIN runs USING (security_id)"""

STALENESS = f"""
SELECT security_id, snap_time, mid_end AS window_end,
    (epoch_us(snap_time) - epoch_us(mid_end)) / 3600000000 AS age_hours,
    CASE WHEN age_hours = 0 THEN 'fresh' WHEN age_hours > 0 THEN 'carried' ELSE 'none'
    END AS freshness
FROM {hourly()}"""

WINDOW_SWEEP = f"""
SELECT snap_id, w.security_id, w.snap_time, s.mid_stdev AS stdev_5, w.mid_stdev AS stdev_20,
    l.mid_stdev AS stdev_120, w.mid_mean AS mean_20,
    sqrt(w.mid_stdev ** 2 * 19 / 20) AS population_stdev_20
FROM {windows()} w JOIN {windows(length=5)} s USING (snap_id)
JOIN {windows(length=120)} l USING (snap_id)"""

MOST_VOLATILE = f"""
SELECT snap_time, (row_number() OVER (
        PARTITION BY snap_time ORDER BY round(mid_stdev / mid_mean, 9) DESC, security_id
    ))::INT AS place, security_id, mid_stdev, mid_stdev / mid_mean AS relative_stdev
FROM {windows()} WHERE mid_mean > 0 AND {ON_THE_HOUR} QUALIFY place <= 10"""

BAND_BREACHES = f"""
SELECT * EXCLUDE (linked), (mid - window_mean) / window_stdev AS z_score FROM (
    SELECT snap_id, security_id, snap_time, mid, linked,
        lag(mid_mean) OVER ({SECURITY_WINDOW_SPEC}) AS window_mean,
        lag(mid_stdev) OVER ({SECURITY_WINDOW_SPEC}) AS window_stdev
    FROM {windows()})
WHERE linked AND window_stdev > 0 AND abs(round(z_score, 4)) > 3"""

LOG_RETURNS = f"""
SELECT snap_id, security_id, snap_time,
    CASE WHEN linked AND mid > 0 AND before > 0 THEN ln(mid / before) END AS log_return
FROM (SELECT *, lag(mid) OVER ({SECURITY_WINDOW_SPEC}) AS before FROM {windows(length=2)})"""

EWMA_VOLATILITY = f"""
SELECT snap_id, security_id, snap_time, len(squares) AS return_count,
    sqrt(list_reduce(squares, lambda v, square: 0.94 * v + 0.06 * square)) AS volatility
FROM (
    SELECT *, list(log_return ** 2) OVER (
        PARTITION BY security_id, restarts ORDER BY snap_time) AS squares
    FROM (SELECT *, count_if(log_return IS NULL) OVER ({SECURITY_WINDOW_SPEC}) AS restarts FROM ({LOG_RETURNS}))
    WHERE log_return IS NOT NULL)"""

WATCHED_SNAPSHOTS = f"FROM {QUOTES} WHERE security_id = 'id_44'"

FIRST_WATCHED_SNAPSHOTS = f"{WATCHED_SNAPSHOTS} ORDER BY snap_time, snap_id LIMIT 50"

SNAPSHOTS_IN_SERIES_ORDER = """
SELECT snap_id, security_id, snap_time FROM price_snaps
ORDER BY security_id NULLS LAST, snap_time NULLS LAST, snap_id"""

SNAPSHOT_TIMING = f"""
SELECT snap_id, snap_time < {START} AS precedes_range, coalesce(NOT {IS_TIMELY}, false) AS is_late
FROM price_snaps"""

SNAPSHOT_GAPS = (
    f"SELECT snap_id, security_id, snap_time, gap_micros FROM ({CONTIGUOUS_RUNS})"
)

SERIES_BREAKS = f"""
SELECT snap_id, security_id, snap_time, contiguity_broken FROM ({CONTIGUOUS_RUNS})"""

COMPLETE_MID_WINDOWS = f"""
SELECT security_id, snap_time, mid_mean, mid_stdev FROM {windows()} WHERE mid_stdev IS NOT NULL"""

FORWARD_FILLED_DEVIATIONS = f"""
SELECT DISTINCT security_id, snap_time, {DEVIATIONS} FROM {carried()} WHERE {ON_THE_HOUR}"""

RANGE_SEEDS = f"""
SELECT security_id, snap_time, {DEVIATIONS} FROM {last_rows_sql(carried(_BEFORE_RANGE))}"""

REPORTING_HOURS = f"""
SELECT snap_time, count(snap_id) AS snap_count
FROM (SELECT {REPORT_HOURS} AS snap_time) LEFT JOIN {QUOTES} USING (snap_time) GROUP BY 1"""

SECURITY_HOURS_WITH_SNAPSHOTS = f"""
SELECT security_id, snap_time, snap_id, mid
FROM ({SECURITY_HOURS}) LEFT JOIN {_LAST_ON_EACH_HOUR} USING (security_id, snap_time)"""

SEEDED_SNAPSHOTS = (
    f"FROM ({SNAPSHOTS_IN_RANGE}) UNION ALL BY NAME FROM ({OPENING_PRICES})"
)

NON_NULL_HOUR_COUNTS = f"""
SELECT security_id, snap_time,
    {format_per_price("count({0}_stdev) OVER (PARTITION BY security_id) AS {0}_hours")}
FROM {hourly()}"""

CORRECTION_REASONS = """
SELECT DISTINCT correction_id, coalesce(reason, '') AS reason FROM snap_corrections"""

MARKET_BETAS = f"""
WITH moves AS (
    SELECT security_id, log_return AS own, median(log_return) OVER same_time AS market
    FROM ({LOG_RETURNS}) WHERE log_return IS NOT NULL
    WINDOW same_time AS (PARTITION BY snap_time) QUALIFY count(*) OVER same_time >= 5),
betas AS (
    SELECT security_id, if(min(own) < max(own) AND min(market) < max(market),
        covar_samp(own, market) / var_samp(market), 0) AS beta
    FROM moves GROUP BY 1 HAVING count(*) >= 20)
SELECT security_id, count(*) AS return_count, stddev_samp(own) AS total_stdev, beta,
    stddev_samp(own - beta * market) AS own_stdev
FROM moves JOIN betas USING (security_id) GROUP BY ALL"""
