"""Reference SQL (DuckDB dialect) for the staging checks and monitoring reports."""

from strata.plans.price_sql import DECIMAL_RE, EVENT_TIME_RE

_T = (
    f"CASE WHEN regexp_full_match(event_occurred_timestamp, '{EVENT_TIME_RE}') "
    "THEN TRY_CAST(event_occurred_timestamp AS TIMESTAMP) END"
)

CHECK_UNIQUE_SQL = """
SELECT event_id, count(*) AS n_rows FROM price_staging
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "SELECT * FROM price_staging WHERE event_id IS NULL"


def _load_counts(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, _source_name, _ingestion_timestamp, count(*) AS n_rows,
       count(DISTINCT event_id) AS n_event_ids, count(*) FILTER (WHERE event_id IS NULL) AS n_null_ids,
       min({_T}) AS first_event, max({_T}) AS last_event
FROM {table} GROUP BY _source_name, _ingestion_timestamp"""


LOAD_COUNTS_SQL = _load_counts("price_staging") + " UNION ALL " + _load_counts("position_staging")

RESPONSE_STATUS_SUMMARY_SQL = """
SELECT source_name, CAST(fetched_at AS DATE) AS fetch_date, status, count(*) AS responses,
       count(DISTINCT body) AS distinct_bodies, coalesce(sum(octet_length(encode(body))), 0) AS body_bytes
FROM api_responses GROUP BY 1, 2, 3"""


def _freshness(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, newest,
       CAST(epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(newest) AS DOUBLE) / 1000000.0 AS age_seconds,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN CAST(epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(newest) AS DOUBLE) / 1000000.0 <= 21600 THEN 'pass'
            WHEN CAST(epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(newest) AS DOUBLE) / 1000000.0 <= 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT max({_T}) AS newest FROM {table})"""


CHECK_FRESHNESS_SQL = _freshness("price_staging") + " UNION ALL " + _freshness("position_staging")

CHECK_VOLUME_ANOMALIES_SQL = f"""
WITH days AS (
  SELECT CAST({_T} AS DATE) AS day FROM price_staging WHERE ({_T}) IS NOT NULL
),
counts AS (SELECT day, count(*) AS row_count FROM days GROUP BY day),
calendar AS (
  SELECT CAST(d AS DATE) AS day FROM range(
    (SELECT CAST(min(day) AS TIMESTAMP) FROM counts), TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)
),
daily AS (
  SELECT c.day, coalesce(n.row_count, 0) AS row_count FROM calendar c LEFT JOIN counts n USING (day)
),
scored AS (
  SELECT day, row_count,
         avg(row_count) OVER w AS m, stddev_samp(row_count) OVER w AS s, count(row_count) OVER w AS n
  FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT day, row_count,
       CASE WHEN n >= 7 THEN m END AS baseline_mean,
       CASE WHEN n >= 7 THEN s END AS baseline_stddev,
       CASE WHEN n >= 7 AND s <> 0 THEN (row_count - m) / s END AS z_score,
       CASE WHEN n < 7 THEN false WHEN s = 0 THEN row_count <> m ELSE abs((row_count - m) / s) > 3 END AS is_anomaly
FROM scored"""

CONTROL_TABLE_COVERAGE_SQL = f"""
WITH quoted AS (
  SELECT CAST(entity AS JSON)->>'coin_name' AS coin_name, count(*) AS quoted_rows, max({_T}) AS last_quoted
  FROM price_staging
  WHERE json_valid(entity) AND json_type(entity) = 'OBJECT' AND CAST(entity AS JSON)->>'coin_name' IS NOT NULL
  GROUP BY 1
),
control AS (
  SELECT coin_name, bool_or(coalesce(enabled, false)) AS in_control FROM coins
  WHERE coin_name IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.coin_name, q.coin_name) AS coin_name, coalesce(c.in_control, false) AS in_control,
       coalesce(q.quoted_rows, 0) AS quoted_rows, q.last_quoted
FROM control c FULL OUTER JOIN quoted q ON c.coin_name = q.coin_name"""


def _key_profile(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, k AS key_name, count(*) AS rows_with_key,
       count(*) FILTER (WHERE v IS NULL OR v = 'None') AS rows_none, min(t) AS first_seen, max(t) AS last_seen
FROM (
  SELECT k, j->>k AS v, t FROM (
    SELECT CAST(entity AS JSON) AS j, unnest(json_keys(CAST(entity AS JSON))) AS k, {_T} AS t
    FROM {table} WHERE json_valid(entity) AND json_type(entity) = 'OBJECT'))
GROUP BY k"""


PAYLOAD_KEY_PROFILE_SQL = _key_profile("price_staging") + " UNION ALL " + _key_profile("position_staging")

COIN_STALENESS_SQL = f"""
WITH newest AS (
  SELECT CAST(entity AS JSON)->>'coin_name' AS coin_name, max({_T}) AS newest
  FROM price_staging
  WHERE json_valid(entity) AND json_type(entity) = 'OBJECT' AND CAST(entity AS JSON)->>'coin_name' IS NOT NULL
  GROUP BY 1
),
aged AS (
  SELECT coin_name, newest,
         CAST(epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(newest) AS DOUBLE) / 1000000.0 AS age_seconds
  FROM newest
)
SELECT coin_name, newest, age_seconds,
       CASE WHEN newest IS NULL THEN 'error' WHEN age_seconds <= 21600 THEN 'pass'
            WHEN age_seconds <= 86400 THEN 'warn' ELSE 'error' END AS status
FROM aged"""


def _quarantine(table: str, value_ok: str) -> str:
    is_object = "(json_valid(entity) AND regexp_matches(entity, '^\\s*\\{'))"
    return f"""
SELECT '{table}' AS table_name, event_id, entity_id, entity, event_occurred_timestamp, _ingestion_timestamp,
       CASE WHEN NOT obj THEN 'bad_json'
            WHEN event_occurred_timestamp IS NOT NULL AND ({_T}) IS NULL THEN 'bad_time'
            WHEN NOT ({value_ok}) THEN 'bad_value' END AS reason
FROM (SELECT *, {is_object} AS obj, CASE WHEN {is_object} THEN TRY_CAST(entity AS JSON) END AS j FROM {table})
WHERE NOT obj OR (event_occurred_timestamp IS NOT NULL AND ({_T}) IS NULL) OR NOT ({value_ok})"""


def _ok(expr: str, valid: str) -> str:
    return f"(({expr}) IS NULL OR ({expr}) = 'None' OR ({valid}) IS NOT NULL)"


def _dec(expr: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_RE}') THEN TRY_CAST({expr} AS DECIMAL({p},{s})) END"


_PRICE_VALUES_OK = " AND ".join(
    [_ok(f"j->>'{k}'", _dec(f"j->>'{k}'", 20, 2)) for k in ["price", "market_cap", "volume", "change"]]
    + [_ok("j->>'last_updated'", _dec("j->>'last_updated'", 18, 6))]
)
_POSITION_VALUES_OK = " AND ".join(
    [_ok(f"j->>'{k}'", _dec(f"j->>'{k}'", 9, 6)) for k in ["latitude", "longitude"]]
    + [_ok("j->>'timestamp'", "CASE WHEN regexp_full_match(j->>'timestamp', '[+-]?[0-9]+') "
           "THEN TRY_CAST(j->>'timestamp' AS DECIMAL(12,0)) END")]
)

QUARANTINE_BAD_ROWS_SQL = (
    _quarantine("price_staging", _PRICE_VALUES_OK) + " UNION ALL " + _quarantine("position_staging", _POSITION_VALUES_OK)
)
