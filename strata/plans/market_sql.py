"""Reference SQL (DuckDB dialect) for the market reports, over ``price_staging``."""

from strata.plans.price_sql import DAILY_MARKET_SHARE_SQL, DAILY_PRICE_STATS_ALL_DATES_SQL, INGEST_TIME_RE, PRICE_EVENTS_CTE, price_bronze_cte

MARKET_INDEX_SQL = f"""
WITH RECURSIVE shares AS ({DAILY_MARKET_SHARE_SQL}),
days AS (SELECT report_date, row_number() OVER (ORDER BY report_date) AS k FROM (SELECT DISTINCT report_date FROM shares)),
worth AS (SELECT coin_name, k, market_cap FROM shares JOIN days USING (report_date) WHERE market_cap > 0),
sums AS (
  SELECT b.k, count(*) AS coins, sum(a.market_cap) AS previous_total, sum(b.market_cap) AS total
  FROM worth a JOIN worth b ON a.coin_name = b.coin_name AND a.k + 1 = b.k GROUP BY b.k
),
daily AS (SELECT days.k, report_date, coalesce(coins, 0) AS coins, previous_total, total FROM days LEFT JOIN sums ON days.k = sums.k),
indexed AS (
  SELECT k, CAST(100 AS DOUBLE) AS index_value FROM daily WHERE k = 1
  UNION ALL
  SELECT d.k, i.index_value * coalesce(CAST(total AS DOUBLE) / CAST(previous_total AS DOUBLE), 1)
  FROM indexed i JOIN daily d ON d.k = i.k + 1
)
SELECT report_date, CAST(coins AS BIGINT) AS coins, CAST(previous_total AS DECIMAL(38,2)) AS previous_total,
  CAST(total AS DECIMAL(38,2)) AS total, 100 * CAST(total - previous_total AS DOUBLE) / CAST(previous_total AS DOUBLE) AS change_percent, index_value
FROM daily JOIN indexed USING (k)
"""

# Typed events with the price as it was staged.
_QUOTES = f"""{PRICE_EVENTS_CTE},
quotes AS (
  SELECT e.*, TRY_CAST(b.coin_price AS DOUBLE) AS exact_price
  FROM events e JOIN bronze b ON e.event_id IS NOT DISTINCT FROM b.event_id
  WHERE e.coin_name IS NOT NULL AND e.last_updated IS NOT NULL AND e.coin_price IS NOT NULL
)"""

# Pairs that share 30 days with a return.
COIN_CORRELATIONS_SQL = f"""
WITH {_QUOTES},
closes AS (
  SELECT coin_name, CAST(last_updated AS DATE) AS day, exact_price AS close FROM quotes
  QUALIFY row_number() OVER (PARTITION BY coin_name, CAST(last_updated AS DATE) ORDER BY last_updated DESC,
    event_occurred_timestamp DESC NULLS LAST, _ingestion_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) = 1
),
returns AS (
  SELECT b.coin_name, b.day, b.close / a.close - 1 AS r FROM closes a JOIN closes b ON a.coin_name = b.coin_name AND a.day + 1 = b.day
  WHERE a.close > 0 AND b.close > 0
)
SELECT a.coin_name AS coin_a, b.coin_name AS coin_b, count(*) AS days,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.coin_name < b.coin_name GROUP BY 1, 2 HAVING count(*) >= 30
"""

# Prices of 24 to 30 hours before, and differences of more than one percentage point.
CHECK_REPORTED_CHANGE_SQL = f"""
WITH {_QUOTES},
priced AS (SELECT *, row_number() OVER () AS id FROM quotes WHERE exact_price > 0),
based AS (
  SELECT a.coin_name, a.change, a.exact_price AS price, b.exact_price AS base FROM priced a JOIN priced b ON a.coin_name = b.coin_name
    AND b.last_updated BETWEEN a.last_updated - INTERVAL 30 HOUR AND a.last_updated - INTERVAL 24 HOUR
  WHERE a.change IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.last_updated DESC, b.event_occurred_timestamp DESC NULLS LAST,
    b._ingestion_timestamp DESC NULLS LAST, b.event_id DESC NULLS LAST) = 1
),
apart AS (SELECT coin_name, abs(CAST(change AS DOUBLE) - 100 * (price - base) / base) AS x FROM based)
SELECT coin_name, count(*) AS compared, count(*) FILTER (x > 1) AS disagreeing, avg(x) AS mean_difference, max(x) AS max_difference
FROM apart GROUP BY 1
"""


def price_report_published_sql(day: str) -> str:
    """The daily statistics of one day from what had arrived when it ended."""
    arrived = (
        f"(SELECT * FROM price_staging WHERE CASE WHEN regexp_full_match(_ingestion_timestamp, '{INGEST_TIME_RE}') "
        f"THEN TRY_CAST(replace(_ingestion_timestamp, 'T', ' ') AS TIMESTAMP) END < DATE '{day}' + INTERVAL 1 DAY)"
    )
    stats = DAILY_PRICE_STATS_ALL_DATES_SQL.replace(price_bronze_cte(), price_bronze_cte(arrived))
    return f"SELECT * FROM ({stats}) WHERE report_date = DATE '{day}'"
