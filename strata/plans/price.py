"""Price layers: staging quotes to bronze, typed events, latest per entity and
the gold reports.

Each model is a pure function of DataFrames.  Rows a layer cannot load are
returned by the matching ``*_rejects`` function instead of failing the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import (
    decimal_ok,
    epoch_ok,
    epoch_to_timestamp,
    to_decimal,
)
from strata.functions.payload import payload_map
from strata.functions.times import parse_event_time, parse_ingest_time
from strata.operators.latest import latest_per_key, newest_event_order
from strata.operators.stats import daily_stats
from strata.schemas import PRICE_BRONZE, PRICE_EVENTS, STAT_MEASURES

# Payload key to bronze column.
PRICE_FIELDS = [
    ("coin_name", "coin_name"),
    ("price", "coin_price"),
    ("market_cap", "market_cap"),
    ("volume", "volume"),
    ("change", "change"),
    ("last_updated", "last_updated"),
]
MONEY_COLUMNS = ["coin_price", "market_cap", "volume", "change"]


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def day_start(value: dt.date) -> Column:
    """Midnight UTC of a date as a foldable timestamp literal (pushes down to scans)."""
    return F.to_timestamp(F.lit(value.isoformat() + " 00:00:00"))


# ---------------------------------------------------------------- bronze


def parse_once(staging: DataFrame) -> DataFrame:
    """Staging rows with ``_payload`` (the parsed entity) and ``_t`` (parsed event time).

    Both come out of a one-row ``inline`` generator: filters on them then stay
    above it instead of being pushed down with the JSON parse copied into the
    filter, so each payload is parsed once.
    """
    parsed = F.struct(
        payload_map("entity").alias("_payload"),
        parse_event_time("event_occurred_timestamp").alias("_t"),
    )
    return staging.select("*", F.inline(F.array(parsed)))


def flatten_prices(staging: DataFrame) -> DataFrame:
    """Staging rows with the payload lifted to text columns.

    Adds ``_t`` (parsed event time) and ``_reject`` ('bad_json', 'bad_time' or
    NULL); keeps ``entity`` and the text event time for tie-breaking.
    """
    parsed = parse_once(staging)
    p = F.col("_payload")
    reject = (
        F.when(p.isNull(), F.lit("bad_json"))
        .when(F.col("event_occurred_timestamp").isNotNull() & F.col("_t").isNull(), F.lit("bad_time"))
    )
    return parsed.select(
        "*",
        reject.alias("_reject"),
        *[p[k].alias(c) for k, c in PRICE_FIELDS],
    )


def bronze_order() -> list[Column]:
    """The bronze ranking: latest time (NULL as latest), then greater ingestion
    text, then greater payload text; the rest only makes the winner unique."""
    return [
        F.col("_t").desc_nulls_first(),
        F.col("_ingestion_timestamp").desc_nulls_last(),
        F.col("entity").desc_nulls_last(),
        F.col("entity_id").desc_nulls_last(),
        F.col("_source_name").desc_nulls_last(),
        F.col("_source_path").desc_nulls_last(),
        F.col("_eot_text").desc_nulls_last(),
    ]


def bronze_candidates(flat: DataFrame, columns: list[str]) -> DataFrame:
    """Loadable flattened rows with the columns the bronze ranking needs."""
    return flat.where(F.col("_reject").isNull()).select(
        *[c for c in columns if c != "event_occurred_timestamp"],
        F.col("_t"),
        F.col("entity"),
        F.col("event_occurred_timestamp").alias("_eot_text"),
    )


# Stored bronze tables keep the payload text and the event time text beside
# the model's columns, so later loads can rank stored rows by the same rule.
BRONZE_RAW = ["_entity", "_eot_text"]


def stored_as_candidates(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Stored bronze rows (with raw columns) in the candidate layout."""
    return stored.select(
        *[c for c in columns if c != "event_occurred_timestamp"],
        F.col("event_occurred_timestamp").alias("_t"),
        F.col("_entity").alias("entity"),
        F.col("_eot_text"),
    )


def finish_bronze(ranked: DataFrame, columns: list[str], keep_raw: bool = False) -> DataFrame:
    cols = [F.col("_t").alias(c) if c == "event_occurred_timestamp" else F.col(c) for c in columns]
    if keep_raw:
        cols += [F.col("entity").alias("_entity"), F.col("_eot_text")]
    return ranked.select(*cols)


def dedupe_bronze(candidates: DataFrame, columns: list[str], keep_raw: bool = False) -> DataFrame:
    """Newest candidate per event id (NULL ids form one group)."""
    return finish_bronze(latest_per_key(candidates, "event_id", bronze_order()), columns, keep_raw)


def price_bronze(staging: DataFrame) -> DataFrame:
    """Flat, deduplicated price events: one row per event id, payload values as text."""
    cols = PRICE_BRONZE.fieldNames()
    return dedupe_bronze(bronze_candidates(flatten_prices(staging), cols), cols)


def price_bronze_rejects(staging: DataFrame) -> DataFrame:
    """Staging rows bronze cannot load, with the reason."""
    flat = flatten_prices(staging)
    return flat.where(F.col("_reject").isNotNull()).select(
        *staging.columns, F.col("_reject").alias("reason")
    )


# ---------------------------------------------------------------- silver


def price_payload_ok() -> Column:
    """True when every payload value silver types is missing or valid for its type."""
    ok = epoch_ok("last_updated")
    for c in MONEY_COLUMNS:
        ok = ok & decimal_ok(c, 20, 2)
    return ok


def price_values_ok() -> Column:
    """True when the payload and the ingestion time are missing or valid."""
    ingest = F.col("_ingestion_timestamp")
    return price_payload_ok() & (ingest.isNull() | parse_ingest_time(ingest).isNotNull())


def price_events(bronze: DataFrame, more: list[Column] | None = None) -> DataFrame:
    """Typed price history from bronze: decimals rounded half away from zero to
    cents, epoch seconds and ingestion text as timestamps.  ``more`` adds columns."""
    typed = {c: to_decimal(c, 20, 2) for c in MONEY_COLUMNS}
    typed["last_updated"] = epoch_to_timestamp("last_updated")
    typed["_ingestion_timestamp"] = parse_ingest_time("_ingestion_timestamp")
    return bronze.where(price_values_ok()).select(
        *[typed.get(c, F.col(c)).alias(c) for c in PRICE_EVENTS.fieldNames()], *(more or [])
    )


def quotes(bronze: DataFrame) -> DataFrame:
    """The typed events with ``exact_price``, the price before it is rounded to cents."""
    return price_events(bronze, [F.col("coin_price").try_cast("double").alias("exact_price")])


def price_events_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose values do not type."""
    return bronze.where(~price_values_ok())


def entity_order() -> list[Column]:
    """Latest poll time (NULL as latest), later ingestion, greater event id (NULL losing)."""
    return newest_event_order(
        [F.col("_ingestion_timestamp").desc_nulls_last(), F.col("event_id").desc_nulls_last()]
    )


def entity_rank() -> Column:
    """A value that is greater the earlier :func:`entity_order` puts a row."""
    return F.struct(F.col("event_occurred_timestamp").isNull().alias("timeless"), "event_occurred_timestamp", "_ingestion_timestamp", "event_id")


def price_entities(events: DataFrame) -> DataFrame:
    """Current state per coin entity: the newest typed event of each entity id."""
    return latest_per_key(events, "entity_id", entity_order())


# ---------------------------------------------------------------- gold


def latest_prices(entities: DataFrame) -> DataFrame:
    """Latest price, market cap, volume, 24-hour change and quote time per coin."""
    return entities.select(
        "coin_name", "coin_price", "market_cap", "volume", "change", "last_updated"
    )


def daily_price_stats(events: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Per coin and quote date (UTC date of ``last_updated``): mean, min and max of
    price, market cap, volume and change.  ``since`` keeps quote dates on or
    after it, with no upper bound."""
    rows = events.where(F.col("last_updated").isNotNull())
    if since is not None:
        rows = rows.where(F.col("last_updated") >= day_start(since))
    return daily_stats(rows, "coin_name", F.to_date("last_updated"), STAT_MEASURES)


def weekly_daily_stats(events: DataFrame, as_of: str | dt.date = "2024-03-31") -> DataFrame:
    """The weekly report: daily statistics for quote dates from ``as_of`` minus 7 days
    on (eight dates through ``as_of``, plus any later ones)."""
    return daily_price_stats(events, as_of_date_minus(as_of, 7))


def as_of_date_minus(as_of: str | dt.date, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def price_layers(staging: DataFrame) -> dict[str, DataFrame]:
    """All price models over one staging input, as lazy DataFrames."""
    bronze = price_bronze(staging)
    events = price_events(bronze)
    entities = price_entities(events)
    return {
        "bronze": bronze,
        "events": events,
        "entities": entities,
        "latest_prices": latest_prices(entities),
    }
