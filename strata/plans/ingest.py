"""Ingest jobs: landed responses and files to envelopes, appended to staging.

Responses are stored before they are mapped (``api_responses``), so mapping is
repeatable: the clock of each record is its response's fetch time, not the
wall clock at mapping.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import mappers
from strata.schemas import BAND_FIELDS, ENVELOPE_COLUMNS
from strata.session import use_conventions
from strata.sources import files, sinks
from strata.sources.tables import read_staging

# Landed source name of each API feed, its mapper and its staging table.
FEEDS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], str]] = {
    "prices": ("quote_service", mappers.map_prices, "price_staging"),
    "position": ("orbit_tracker", mappers.map_position, "position_staging"),
    "exchanges": ("exchange_directory", mappers.map_exchanges, "exchange_staging"),
    "people": ("crew_roster", mappers.map_people, "people_staging"),
}


def map_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Envelopes of one feed from landed responses of any source."""
    source, mapper, _ = FEEDS[feed]
    return mapper(responses.where(F.col("source_name") == source))


def ingest_feed(spark: SparkSession, responses: DataFrame, feed: str, staging_path: str) -> DataFrame:
    """Map one feed's landed responses and append them to its staging table.

    Returns the staging table as read back after the append.
    """
    use_conventions(spark)
    sinks.append_staging(map_feed(responses, feed), staging_path)
    return read_staging(spark, staging_path)


def hourly_ingest(spark: SparkSession, responses: DataFrame, staging_root: str) -> DataFrame:
    """Position responses first, then quote responses, each into its staging table.

    A failure in the position step raises before any price row is written.
    Returns the rows of both tables with ``staging_table`` naming each.
    """
    out = None
    for feed in ("position", "prices"):
        table = FEEDS[feed][2]
        rows = ingest_feed(spark, responses, feed, f"{staging_root}/{table}")
        rows = rows.select(F.lit(table).alias("staging_table"), *ENVELOPE_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


def band_envelopes(
    spark: SparkSession,
    landing: str,
    clock: str | dt.datetime = "2024-04-01 00:00:00",
    layout: str = "records",
) -> DataFrame:
    """Band records from every JSON file under ``landing`` as envelopes.

    ``layout`` is 'records' (array of objects per file) or 'columns' (object
    of field -> {record index -> value}); the whole load shares one clock.
    """
    use_conventions(spark)
    reader = files.read_json_records if layout == "records" else files.read_json_columns
    records = reader(spark, landing, BAND_FIELDS)
    text = clock.isoformat(sep=" ") if isinstance(clock, dt.datetime) else str(clock)
    return mappers.map_bands(records, F.to_timestamp(F.lit(text)))


def ingest_band_files(
    spark: SparkSession,
    landing: str,
    staging_path: str,
    clock: str | dt.datetime = "2024-04-01 00:00:00",
    layout: str = "records",
) -> DataFrame:
    """Append envelopes of every landed band file to band staging; returns the table."""
    sinks.append_staging(band_envelopes(spark, landing, clock, layout), staging_path)
    return read_staging(spark, staging_path)
