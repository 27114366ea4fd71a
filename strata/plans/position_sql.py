"""Reference SQL (DuckDB dialect) for the position models."""

from strata.plans.price_sql import DECIMAL_RE, EVENT_TIME_RE, INGEST_TIME_RE


def _coord(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = 'None' THEN NULL "
        f"WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DECIMAL(9,6)) END"
    )


_READING = (
    'CASE WHEN "timestamp" IS NULL OR "timestamp" = \'None\' THEN NULL '
    "WHEN regexp_full_match(\"timestamp\", '[+-]?[0-9]+') THEN "
    'make_timestamp(CAST(TRY_CAST("timestamp" AS DECIMAL(12,0)) AS BIGINT) * 1000000) END'
)
_INGEST = (
    f"CASE WHEN regexp_full_match(_ingestion_timestamp, '{INGEST_TIME_RE}') "
    "THEN TRY_CAST(replace(_ingestion_timestamp, 'T', ' ') AS TIMESTAMP) END"
)

POSITION_BRONZE_CTE = f"""
staged AS (
  SELECT *,
    CASE WHEN json_valid(entity) AND json_type(entity) = 'OBJECT' THEN CAST(entity AS JSON) END AS j,
    CASE WHEN regexp_full_match(event_occurred_timestamp, '{EVENT_TIME_RE}')
         THEN TRY_CAST(event_occurred_timestamp AS TIMESTAMP) END AS t
  FROM position_staging
),
cand AS (
  SELECT event_id, entity_id, t, j->>'timestamp' AS "timestamp", j->>'message' AS message,
         j->>'latitude' AS latitude, j->>'longitude' AS longitude,
         _ingestion_timestamp, _source_name, _source_path, entity, event_occurred_timestamp AS eot
  FROM staged
  WHERE j IS NOT NULL AND (event_occurred_timestamp IS NULL OR t IS NOT NULL)
),
bronze AS (
  SELECT event_id, entity_id, t AS event_occurred_timestamp, "timestamp", message, latitude, longitude,
         _ingestion_timestamp, _source_name, _source_path
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY t DESC NULLS FIRST, _ingestion_timestamp DESC NULLS LAST, entity DESC NULLS LAST,
               entity_id DESC NULLS LAST, _source_name DESC NULLS LAST, _source_path DESC NULLS LAST,
               eot DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1
)"""

POSITION_EVENTS_CTE = POSITION_BRONZE_CTE + f""",
events AS (
  SELECT event_id, entity_id, event_occurred_timestamp, {_READING} AS "timestamp", message,
         {_coord('latitude')} AS latitude, {_coord('longitude')} AS longitude,
         {_INGEST} AS _ingestion_timestamp, _source_name, _source_path
  FROM bronze
  WHERE ("timestamp" IS NULL OR "timestamp" = 'None' OR ({_READING}) IS NOT NULL)
    AND (latitude IS NULL OR latitude = 'None' OR ({_coord('latitude')}) IS NOT NULL)
    AND (longitude IS NULL OR longitude = 'None' OR ({_coord('longitude')}) IS NOT NULL)
    AND (_ingestion_timestamp IS NULL OR ({_INGEST}) IS NOT NULL)
)"""

POSITION_BRONZE_SQL = "WITH " + POSITION_BRONZE_CTE + " SELECT * FROM bronze"
POSITION_EVENTS_SQL = "WITH " + POSITION_EVENTS_CTE + " SELECT * FROM events"
POSITION_ENTITIES_SQL = "WITH " + POSITION_EVENTS_CTE + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY entity_id
    ORDER BY event_occurred_timestamp DESC NULLS FIRST, _ingestion_timestamp DESC NULLS LAST,
             event_id DESC NULLS LAST) AS rn
  FROM events) WHERE rn = 1"""
