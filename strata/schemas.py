"""Table schemas of the staging envelope and of the refined layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The nine text columns every staging table holds, in this order.
ENVELOPE_COLUMNS = [
    "event_id",
    "entity_id",
    "entity",
    "event_occurred_timestamp",
    "_ingestion_date",
    "_ingestion_timestamp",
    "_source_name",
    "_source_path",
    "_raw_json",
]
ENVELOPE = StructType([StructField(c, StringType()) for c in ENVELOPE_COLUMNS])

# Landed HTTP responses awaiting mapping.
RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("source_name", StringType()),
        StructField("endpoint", StringType()),
        StructField("query", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

# Control table of requested coin ids.
COINS = StructType(
    [
        StructField("coin_name", StringType()),
        StructField("enabled", BooleanType()),
        StructField("added_at", TimestampNTZType()),
    ]
)

# Records read from landed band files.
BAND_FIELDS = ["band_name", "fans", "formed", "origin", "split", "style"]
BAND_ROWS = StructType(
    [StructField("file_path", StringType())]
    + [StructField(c, StringType()) for c in BAND_FIELDS]
)

MONEY = DecimalType(20, 2)
COORD = DecimalType(9, 6)

PRICE_PAYLOAD_KEYS = ["coin_name", "price", "market_cap", "volume", "change", "last_updated"]
POSITION_PAYLOAD_KEYS = ["timestamp", "message", "latitude", "longitude"]

PRICE_BRONZE = StructType(
    [
        StructField("event_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("event_occurred_timestamp", TimestampType()),
        StructField("coin_name", StringType()),
        StructField("coin_price", StringType()),
        StructField("market_cap", StringType()),
        StructField("volume", StringType()),
        StructField("change", StringType()),
        StructField("last_updated", StringType()),
        StructField("_ingestion_timestamp", StringType()),
        StructField("_source_name", StringType()),
        StructField("_source_path", StringType()),
    ]
)
POSITION_BRONZE = StructType(
    [
        StructField("event_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("event_occurred_timestamp", TimestampType()),
        StructField("timestamp", StringType()),
        StructField("message", StringType()),
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
        StructField("_ingestion_timestamp", StringType()),
        StructField("_source_name", StringType()),
        StructField("_source_path", StringType()),
    ]
)
PRICE_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("event_occurred_timestamp", TimestampType()),
        StructField("coin_name", StringType()),
        StructField("coin_price", MONEY),
        StructField("market_cap", MONEY),
        StructField("volume", MONEY),
        StructField("change", MONEY),
        StructField("last_updated", TimestampType()),
        StructField("_ingestion_timestamp", TimestampType()),
        StructField("_source_name", StringType()),
        StructField("_source_path", StringType()),
    ]
)
POSITION_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("event_occurred_timestamp", TimestampType()),
        StructField("timestamp", TimestampType()),
        StructField("message", StringType()),
        StructField("latitude", COORD),
        StructField("longitude", COORD),
        StructField("_ingestion_timestamp", TimestampType()),
        StructField("_source_name", StringType()),
        StructField("_source_path", StringType()),
    ]
)

STAT_MEASURES = ["coin_price", "market_cap", "volume", "change"]
DAILY_STATS = StructType(
    [StructField("coin_name", StringType()), StructField("report_date", DateType())]
    + [
        StructField(f"{kind}_{m}", MONEY)
        for m in STAT_MEASURES
        for kind in ("average", "min", "max")
    ]
)
