"""Position layers: staging readings to bronze, typed events and latest row per
reading entity (each reading time is its own entity)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import (
    decimal_ok,
    to_decimal,
    whole_epoch_ok,
    whole_epoch_to_timestamp,
)
from strata.functions.times import parse_ingest_time
from strata.operators.latest import latest_per_key
from strata.plans.price import bronze_candidates, dedupe_bronze, entity_order, parse_once
from strata.schemas import POSITION_BRONZE, POSITION_EVENTS

POSITION_FIELDS = ["timestamp", "message", "latitude", "longitude"]


def flatten_positions(staging: DataFrame) -> DataFrame:
    """Staging rows with payload text columns, ``_t`` and ``_reject``."""
    parsed = parse_once(staging)
    p = F.col("_payload")
    reject = (
        F.when(p.isNull(), F.lit("bad_json"))
        .when(F.col("event_occurred_timestamp").isNotNull() & F.col("_t").isNull(), F.lit("bad_time"))
    )
    return parsed.select(
        "*",
        reject.alias("_reject"),
        *[p[k].alias(k) for k in POSITION_FIELDS],
    )


def position_bronze(staging: DataFrame) -> DataFrame:
    """Flat, deduplicated position events: one row per event id."""
    cols = POSITION_BRONZE.fieldNames()
    return dedupe_bronze(bronze_candidates(flatten_positions(staging), cols), cols)


def position_bronze_rejects(staging: DataFrame) -> DataFrame:
    flat = flatten_positions(staging)
    return flat.where(F.col("_reject").isNotNull()).select(
        *staging.columns, F.col("_reject").alias("reason")
    )


def position_payload_ok() -> Column:
    """Reading time whole epoch seconds; coordinates fit DECIMAL(9,6) after rounding."""
    return whole_epoch_ok("timestamp") & decimal_ok("latitude", 9, 6) & decimal_ok("longitude", 9, 6)


def position_values_ok() -> Column:
    """True when the payload and the ingestion time are missing or valid."""
    ingest = F.col("_ingestion_timestamp")
    return position_payload_ok() & (ingest.isNull() | parse_ingest_time(ingest).isNotNull())


def position_events(bronze: DataFrame) -> DataFrame:
    """Typed reading history: reading time, six-place coordinates."""
    typed = {
        "timestamp": whole_epoch_to_timestamp("timestamp"),
        "latitude": to_decimal("latitude", 9, 6),
        "longitude": to_decimal("longitude", 9, 6),
        "message": F.col("message").cast("string"),
        "_ingestion_timestamp": parse_ingest_time("_ingestion_timestamp"),
    }
    return bronze.where(position_values_ok()).select(
        *[typed.get(c, F.col(c)).alias(c) for c in POSITION_EVENTS.fieldNames()]
    )


def position_events_rejects(bronze: DataFrame) -> DataFrame:
    return bronze.where(~position_values_ok())


def position_entities(events: DataFrame) -> DataFrame:
    """Latest typed row per position entity id (one per reading)."""
    return latest_per_key(events, "entity_id", entity_order())


def position_layers(staging: DataFrame) -> dict[str, DataFrame]:
    bronze = position_bronze(staging)
    events = position_events(bronze)
    return {"bronze": bronze, "events": events, "entities": position_entities(events)}
