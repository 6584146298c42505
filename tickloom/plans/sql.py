"""What the jobs' runs return, stated in plain DuckDB SQL. Tests compare the two."""

from tickloom.fx.sql import (
    AMENDMENTS_CTE,
    ANALYST_COMMENT,
    CONVERSION_CTES,
    PARSED_FEED_CTES,
)
from tickloom.volatility.sql import (
    DEVIATIONS,
    END,
    HAS_KEY,
    SECURITY_WINDOW_SPEC,
    IS_TIMELY,
    QUOTES,
    REPORT_HOURS,
    SECURITY_HOURS,
    START,
    WITHOUT_NAN,
    carried,
    format_per_price,
    hourly,
    last_rows_sql,
    number,
    windows,
)

_CUTOFF = "TIMESTAMP '2021-11-21 12:00:00'"
_BEFORE_CUTOFF = carried(f"(FROM price_snaps WHERE snap_time < {_CUTOFF})")
_LATEST_CORRECTIONS_CTE = f"""winners AS (
    SELECT correction_id, security_id, snap_time, change_kind, {WITHOUT_NAN} FROM snap_corrections
    WHERE {HAS_KEY} AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY security_id, snap_time
        ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1)"""


def _scheduled_run_sql(hour: str) -> str:
    known = f"""(FROM price_snaps
        WHERE snap_time <= {hour} AND received_at <= {hour} + INTERVAL 10 MINUTE)"""
    return f"SELECT security_id, {hour} AS snap_time, {DEVIATIONS} FROM {last_rows_sql(carried(known))}"


CONVERTED_PRICES = f"""{CONVERSION_CTES}
SELECT price_id, ts, ccy_pair, price, received_at, convert_price, conversion_factor,
    spot_mid_rate, new_price, comments
FROM converted"""

CONVERTED_PRICES_FOR_ANALYSTS = f"""{CONVERSION_CTES}
SELECT price_id, ts, ccy_pair, price, convert_price, conversion_factor, spot_mid_rate,
    spot_ts AS timestamp_preceding, new_price, {ANALYST_COMMENT} AS comments
FROM converted"""

CONVERTED_PRICE_TABLE = f"""{CONVERSION_CTES}
SELECT price_id, ts, ccy_pair, price, spot_mid_rate, new_price, comments FROM converted"""

HOURLY_DEVIATIONS = f"SELECT security_id, snap_time, {DEVIATIONS} FROM {hourly()}"

JOB_SUMMARIES = f"""
SELECT 'rates' AS job, 1 AS run_order, count(*) AS input_rows, count(*) AS output_rows,
    min(ts) AS first_time, max(ts) AS last_time
FROM fx_prices
UNION ALL
SELECT 'stdev', 2, (SELECT count(*) FROM price_snaps), count(*), min(snap_time), max(snap_time)
FROM ({SECURITY_HOURS})"""

PRICES_WITH_RULES = f"""{CONVERSION_CTES}
SELECT row_number() OVER (ORDER BY ts NULLS LAST, price_id) AS row_no, price_id, ts,
    nullif(ccy_pair, '') AS ccy_pair, price, convert_price, conversion_factor
FROM prices LEFT JOIN rules USING (ccy_pair)"""

EXPORTED_SPOTS = f"""
SELECT nullif(ccy_pair, '') AS ccy_pair, ts, {number("spot_mid_rate")} AS spot_mid_rate
FROM fx_spots"""

DELIVERED_SNAPSHOTS = "FROM price_snaps"

RULE_LINE_VALIDATION = r"""
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line FROM fx_rule_lines
    WHERE line_no <> 1 AND line <> ''),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw FROM lines),
fields AS (
    SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END FOR x IN raw] AS f,
        len(raw) = 3 AND concat_ws(',', raw[1], raw[2], raw[3]) = line AND f[1] <> ''
        AND lower(f[2]) IN ('true', 'false', '')
        AND regexp_full_match(f[3], '([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)?') AS sound
    FROM split),
judged AS (
    SELECT file_name, line_no, CASE WHEN sound THEN f[1] END AS ccy_pair,
        CASE WHEN sound THEN try_cast(f[2] AS BOOLEAN) END AS convert_price,
        CASE WHEN sound THEN try_cast(f[3] AS DOUBLE) END AS conversion_factor,
        CASE WHEN NOT sound THEN 'malformed'
            WHEN line_no > min(line_no) OVER (PARTITION BY file_name, sound, f[1]) THEN 'repeated'
            ELSE 'ok' END AS status
    FROM fields)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY file_name) AS file_valid FROM judged"""

TYPED_FEED = f"""{PARSED_FEED_CTES}
SELECT entry_id, ts, ccy_pair, {number("price")} AS price,
    CASE WHEN ts IS NOT NULL THEN 'ok' WHEN trim(ts_text, ' ') <> '' THEN 'unreadable'
        ELSE 'missing' END AS status
FROM parsed"""

AMENDED_RULES = f"""{CONVERSION_CTES}, {AMENDMENTS_CTE},
winners AS (
    FROM amendments WHERE valid_from <= {END}
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY ccy_pair))
SELECT ccy_pair, convert_price, conversion_factor, change_id FROM winners
WHERE change_kind = 'upsert'
UNION ALL BY NAME FROM rules ANTI JOIN winners USING (ccy_pair)"""

RULE_HISTORY = f"""{CONVERSION_CTES}, {AMENDMENTS_CTE},
events AS (
    SELECT ccy_pair, valid_from, convert_price, conversion_factor,
        CASE WHEN change_kind IS DISTINCT FROM 'delete'
            THEN concat(convert_price, '/', conversion_factor + 0) END AS terms
    FROM (FROM amendments UNION ALL BY NAME FROM rules)),
starts AS (
    FROM events
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY ccy_pair ORDER BY valid_from NULLS FIRST))
SELECT ccy_pair,
    (row_number() OVER (PARTITION BY ccy_pair ORDER BY valid_from NULLS FIRST))::INT AS version_no,
    valid_from, (SELECT min(n.valid_from) FROM starts n WHERE n.ccy_pair = s.ccy_pair
        AND (s.valid_from IS NULL OR n.valid_from > s.valid_from)) AS valid_to,
    convert_price, conversion_factor
FROM starts s WHERE terms IS NOT NULL"""

MERGED_SNAPSHOTS = f"""
WITH {_LATEST_CORRECTIONS_CTE},
stored AS (FROM {QUOTES} QUALIFY snap_id = min(snap_id) OVER (PARTITION BY security_id, snap_time))
SELECT security_id, snap_time, w.bid, w.mid, w.ask,
    CASE WHEN snap_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin, correction_id
FROM winners w LEFT JOIN stored USING (security_id, snap_time) WHERE change_kind = 'upsert'
UNION ALL
SELECT security_id, snap_time, bid, mid, ask, 'kept', NULL
FROM stored ANTI JOIN winners USING (security_id, snap_time)"""

SAVED_STATE = f"""
SELECT r.snap_id, security_id, r.snap_time, r.bid, r.mid, r.ask,
    l.bid_stdev, l.mid_stdev, l.ask_stdev
FROM {last_rows_sql(_BEFORE_CUTOFF, 19)} r JOIN {last_rows_sql(_BEFORE_CUTOFF)} l USING (security_id)"""

RESUMED_DEVIATIONS = (
    f"SELECT security_id, snap_time, {DEVIATIONS} FROM {hourly(start=_CUTOFF)}"
)

SCHEDULED_DEVIATIONS = " UNION ALL ".join(
    _scheduled_run_sql(f"TIMESTAMP '2021-11-23 {hour:02d}:00:00'")
    for hour in range(4, 10)
)

RESTATED_DEVIATIONS = f"""
WITH {_LATEST_CORRECTIONS_CTE},
corrected AS (
    FROM price_snaps ANTI JOIN winners USING (security_id, snap_time)
    UNION ALL BY NAME FROM winners WHERE change_kind = 'upsert')
SELECT security_id, snap_time, o.mid_stdev AS old_mid_stdev, n.mid_stdev AS new_mid_stdev
FROM (SELECT security_id, {REPORT_HOURS} AS snap_time
    FROM (SELECT DISTINCT security_id FROM winners))
LEFT JOIN {hourly()} o USING (security_id, snap_time)
LEFT JOIN {hourly("corrected")} n USING (security_id, snap_time)"""

REPROCESSED_DEVIATIONS = f"""
SELECT security_id, snap_time, o.mid_stdev AS old_mid_stdev, n.mid_stdev AS new_mid_stdev
FROM {hourly()} n
LEFT JOIN {hourly(f"(FROM price_snaps WHERE {IS_TIMELY})")} o USING (security_id, snap_time)
WHERE o.mid_ids IS DISTINCT FROM n.mid_ids"""

_WINDOW_STARTS = format_per_price(
    "max(place) FILTER ({0}_stdev IS NOT NULL) OVER security - 19"
)
SNAPSHOT_TIERS = f"""
WITH placed AS (
    SELECT *, row_number() OVER ({SECURITY_WINDOW_SPEC}) AS place FROM {windows()} WHERE snap_time < {START}),
spent AS (
    SELECT snap_id FROM placed WINDOW security AS (PARTITION BY security_id)
    QUALIFY place < least(max(place) OVER security - 18, {_WINDOW_STARTS}))
SELECT snap_id, security_id, snap_time, {WITHOUT_NAN}, received_at,
    if({HAS_KEY} AND snap_id NOT IN (FROM spent), 'live', 'archive') AS tier
FROM price_snaps"""
