"""Reference SQL (DuckDB dialect) for the price models, over views named after
the landed tables.  Tests compare each model with its statement."""

# Shape checks shared by the statements.
EVENT_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
INGEST_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _money(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = 'None' THEN NULL "
        f"WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DECIMAL(20,2)) END"
    )


def _money_ok(c: str) -> str:
    return f"({c} IS NULL OR {c} = 'None' OR ({_money(c)}) IS NOT NULL)"


_EPOCH = (
    "CASE WHEN last_updated IS NULL OR last_updated = 'None' THEN NULL "
    f"WHEN regexp_full_match(last_updated, '{DECIMAL_RE}') THEN make_timestamp(CAST("
    "TRY_CAST(last_updated AS DECIMAL(18,6)) * CAST(1000000 AS DECIMAL(38,0)) AS BIGINT)) END"
)
_INGEST = (
    f"CASE WHEN regexp_full_match(_ingestion_timestamp, '{INGEST_TIME_RE}') "
    "THEN TRY_CAST(replace(_ingestion_timestamp, 'T', ' ') AS TIMESTAMP) END"
)

# Staging quotes flattened and deduplicated per event id.
PRICE_BRONZE_CTE_TEMPLATE = """
staged AS (
  SELECT *,
    CASE WHEN json_valid(entity) AND json_type(entity) = 'OBJECT' THEN CAST(entity AS JSON) END AS j,
    CASE WHEN regexp_full_match(event_occurred_timestamp, '@EVENT_TIME_RE@')
         THEN TRY_CAST(event_occurred_timestamp AS TIMESTAMP) END AS t
  FROM @SOURCE@
),
cand AS (
  SELECT event_id, entity_id, t, j->>'coin_name' AS coin_name, j->>'price' AS coin_price,
         j->>'market_cap' AS market_cap, j->>'volume' AS volume, j->>'change' AS change,
         j->>'last_updated' AS last_updated, _ingestion_timestamp, _source_name, _source_path,
         entity, event_occurred_timestamp AS eot
  FROM staged
  WHERE j IS NOT NULL AND (event_occurred_timestamp IS NULL OR t IS NOT NULL)
),
bronze AS (
  SELECT event_id, entity_id, t AS event_occurred_timestamp, coin_name, coin_price, market_cap,
         volume, change, last_updated, _ingestion_timestamp, _source_name, _source_path
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY t DESC NULLS FIRST, _ingestion_timestamp DESC NULLS LAST, entity DESC NULLS LAST,
               entity_id DESC NULLS LAST, _source_name DESC NULLS LAST, _source_path DESC NULLS LAST,
               eot DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1
)"""


def price_bronze_cte(source: str = "price_staging") -> str:
    """The bronze CTEs over a staging relation (a table name or a subquery)."""
    return PRICE_BRONZE_CTE_TEMPLATE.replace("@EVENT_TIME_RE@", EVENT_TIME_RE).replace("@SOURCE@", source)


PRICE_BRONZE_CTE = price_bronze_cte()

# Bronze typed: decimals rounded to cents, epoch seconds and ingestion text as timestamps.
PRICE_EVENTS_CTE = PRICE_BRONZE_CTE + f""",
events AS (
  SELECT event_id, entity_id, event_occurred_timestamp, coin_name,
         {_money('coin_price')} AS coin_price, {_money('market_cap')} AS market_cap,
         {_money('volume')} AS volume, {_money('change')} AS change,
         {_EPOCH} AS last_updated, {_INGEST} AS _ingestion_timestamp, _source_name, _source_path
  FROM bronze
  WHERE {_money_ok('coin_price')} AND {_money_ok('market_cap')} AND {_money_ok('volume')}
    AND {_money_ok('change')}
    AND (last_updated IS NULL OR last_updated = 'None' OR ({_EPOCH}) IS NOT NULL)
    AND (_ingestion_timestamp IS NULL OR ({_INGEST}) IS NOT NULL)
)"""

PRICE_ENTITIES_CTE = PRICE_EVENTS_CTE + """,
entities AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY entity_id
      ORDER BY event_occurred_timestamp DESC NULLS FIRST, _ingestion_timestamp DESC NULLS LAST,
               event_id DESC NULLS LAST) AS rn
    FROM events) WHERE rn = 1
)"""


def _rounded_mean(c: str) -> str:
    u = f"CAST({c} * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN count({c}) = 0 THEN NULL ELSE CAST("
        f"(CASE WHEN sum({u}) < 0 THEN -1 ELSE 1 END) * ((2 * abs(sum({u})) + count({c})) // (2 * count({c})))"
        f" AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(20,2))"
    )


def _daily_stats(where: str) -> str:
    cols = []
    for m in ["coin_price", "market_cap", "volume", "change"]:
        cols += [f"{_rounded_mean(m)} AS average_{m}", f"min({m}) AS min_{m}", f"max({m}) AS max_{m}"]
    return (
        "SELECT coin_name, CAST(last_updated AS DATE) AS report_date, "
        + ", ".join(cols)
        + f" FROM events WHERE last_updated IS NOT NULL {where} GROUP BY 1, 2"
    )


PRICE_BRONZE_SQL = "WITH " + PRICE_BRONZE_CTE + " SELECT * FROM bronze"
PRICE_EVENTS_SQL = "WITH " + PRICE_EVENTS_CTE + " SELECT * FROM events"
PRICE_ENTITIES_SQL = "WITH " + PRICE_ENTITIES_CTE + " SELECT * FROM entities"
LATEST_PRICES_SQL = (
    "WITH " + PRICE_ENTITIES_CTE
    + " SELECT coin_name, coin_price, market_cap, volume, change, last_updated FROM entities"
)
CURRENT_PRICE_SQL = "WITH " + PRICE_ENTITIES_CTE + " SELECT coin_name, coin_price FROM entities"
CHANGE_24H_SQL = "WITH " + PRICE_ENTITIES_CTE + " SELECT coin_name, change FROM entities"
DAILY_PRICE_STATS_ALL_DATES_SQL = "WITH " + PRICE_EVENTS_CTE + " " + _daily_stats("")
# Default report date 2024-03-31: quote dates from 2024-03-24 on.
WEEKLY_DAILY_STATS_SQL = (
    "WITH " + PRICE_EVENTS_CTE + " "
    + _daily_stats("AND CAST(last_updated AS DATE) >= DATE '2024-03-31' - INTERVAL 7 DAY")
)

DAILY_CLOSE_CTE = PRICE_EVENTS_CTE + """,
closes AS (
  SELECT coin_name, CAST(last_updated AS DATE) AS report_date,
         arg_max(coin_price, (last_updated, event_occurred_timestamp IS NOT NULL,
                              event_occurred_timestamp, _ingestion_timestamp, event_id)) AS close
  FROM events WHERE last_updated IS NOT NULL AND coin_price IS NOT NULL
  GROUP BY 1, 2
)"""
DAILY_MARKET_SHARE_SQL = f"""
WITH {PRICE_EVENTS_CTE},
ranked AS (
  SELECT coin_name, CAST(last_updated AS DATE) AS report_date, market_cap,
    row_number() OVER (
      PARTITION BY coin_name, CAST(last_updated AS DATE)
      ORDER BY last_updated DESC, event_occurred_timestamp DESC NULLS LAST,
        _ingestion_timestamp DESC NULLS LAST, event_id DESC NULLS LAST
    ) AS n
  FROM events
  WHERE coin_name IS NOT NULL AND last_updated IS NOT NULL AND market_cap IS NOT NULL
),
totals AS (SELECT report_date, sum(market_cap) AS total FROM ranked WHERE n = 1 GROUP BY report_date)
SELECT coin_name, report_date, market_cap, CAST(total AS DECIMAL(38,2)) AS total_market_cap,
  CASE WHEN total <> 0 THEN 100 * CAST(market_cap AS DOUBLE) / CAST(total AS DOUBLE) END AS share_percent,
  CAST(row_number() OVER (PARTITION BY report_date ORDER BY market_cap DESC, coin_name) AS INTEGER) AS market_rank
FROM ranked JOIN totals USING (report_date)
WHERE n = 1
"""

DAILY_CLOSE_SQL = "WITH " + DAILY_CLOSE_CTE + " SELECT * FROM closes"

YEAR_ON_YEAR_SQL = "WITH " + DAILY_CLOSE_CTE + """
SELECT c.coin_name, c.report_date, c.close, p.close AS prior_close,
       CASE WHEN p.close IS NULL OR p.close = 0 THEN NULL
            ELSE CAST(c.close - p.close AS DOUBLE) / CAST(p.close AS DOUBLE) * 100.0 END AS yoy_pct
FROM closes c LEFT JOIN closes p
  ON p.coin_name = c.coin_name AND p.report_date = CAST(c.report_date - INTERVAL 12 MONTH AS DATE)
WHERE c.coin_name IS NOT NULL"""

WEEKLY_PERFORMANCE_CTE = PRICE_EVENTS_CTE + """,
perf AS (
  SELECT coin_name,
         arg_min(coin_price, (last_updated, event_occurred_timestamp IS NULL, event_occurred_timestamp,
                              _ingestion_timestamp, event_id)) AS first_price,
         arg_max(coin_price, (last_updated, event_occurred_timestamp IS NOT NULL, event_occurred_timestamp,
                              _ingestion_timestamp, event_id)) AS last_price
  FROM events
  WHERE coin_name IS NOT NULL AND coin_price IS NOT NULL AND last_updated IS NOT NULL
    AND CAST(last_updated AS DATE) >= DATE '2024-03-31' - INTERVAL 7 DAY
  GROUP BY 1
),
perf_pct AS (
  SELECT coin_name, first_price, last_price,
         CASE WHEN first_price = 0 THEN NULL
              ELSE CAST(last_price - first_price AS DOUBLE) / CAST(first_price AS DOUBLE) * 100.0 END AS pct_change
  FROM perf
)"""
WEEKLY_PERFORMANCE_SQL = "WITH " + WEEKLY_PERFORMANCE_CTE + " SELECT * FROM perf_pct"
MOST_IMPROVED_SQL = "WITH " + WEEKLY_PERFORMANCE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, coin_name) AS INTEGER) AS rank, coin_name, pct_change
FROM perf_pct WHERE pct_change IS NOT NULL AND coin_name IS NOT NULL
ORDER BY pct_change DESC, coin_name LIMIT 10"""

MOST_VOLATILE_SQL = "WITH " + DAILY_CLOSE_CTE + """,
rets AS (
  SELECT coin_name,
         CASE WHEN lag(close) OVER w = 0 THEN NULL
              ELSE CAST(close AS DOUBLE) / CAST(lag(close) OVER w AS DOUBLE) - 1.0 END AS ret
  FROM closes
  WHERE coin_name IS NOT NULL AND report_date >= DATE '2024-03-31' - INTERVAL 7 DAY
  WINDOW w AS (PARTITION BY coin_name ORDER BY report_date)
),
vol AS (
  SELECT coin_name, stddev_samp(ret) AS volatility FROM rets GROUP BY 1 HAVING count(ret) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, coin_name) AS INTEGER) AS rank, coin_name, volatility
FROM vol ORDER BY volatility DESC, coin_name LIMIT 10"""

# Staging rows from the default cutoff on that a bronze load built from the
# rows before it would lose.
LATE_ROWS_SQL = "WITH " + price_bronze_cte(
    "(SELECT * FROM price_staging WHERE _ingestion_timestamp < '2024-01-01T00:00:00')"
) + f""",
mark AS (SELECT max(event_occurred_timestamp) AS m FROM bronze),
later AS (
  SELECT *, CASE WHEN regexp_full_match(event_occurred_timestamp, '{EVENT_TIME_RE}')
                 THEN TRY_CAST(event_occurred_timestamp AS TIMESTAMP) END AS lt
  FROM price_staging
  WHERE _ingestion_timestamp >= '2024-01-01T00:00:00'
    AND json_valid(entity) AND json_type(entity) = 'OBJECT'
)
SELECT event_id, entity_id, entity, event_occurred_timestamp, _ingestion_date, _ingestion_timestamp,
       _source_name, _source_path, _raw_json
FROM later, mark
WHERE m IS NOT NULL AND (lt IS NULL OR lt <= m)
  AND (event_id IS NULL OR event_id NOT IN (SELECT event_id FROM bronze WHERE event_id IS NOT NULL))"""
