"""Full and incremental refreshes of the layer tables.

Each layer has a high-water mark, the greatest non-NULL event time it stores.
An incremental run takes the upstream rows strictly newer than the mark (all
rows when there is none), keeps the newest per key by the layer's rule and
upserts them.  Rows at or before the mark are not loaded, even for unseen keys
(see :func:`late_rows`); a lookback widens the window and ranks the window's
rows together with the stored ones, so an older arrival never replaces a
newer stored row.  Rows a layer cannot load go to a rejects table instead of
failing the run; each distinct one is kept once, however often it is loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.times import parse_event_time
from strata.plans import position, price
from strata.plans.store import LayerTable
from strata.schemas import (
    POSITION_BRONZE,
    POSITION_EVENTS,
    PRICE_BRONZE,
    PRICE_EVENTS,
)
from strata.session import path_exists, scratch_copy
from strata.sources import sinks


@dataclass(frozen=True)
class Feed:
    name: str
    flatten: Callable[[DataFrame], DataFrame]
    bronze_schema: StructType
    events_schema: StructType
    type_rows: Callable[[DataFrame], DataFrame]
    type_rejects: Callable[[DataFrame], DataFrame]
    latest: Callable[[DataFrame], DataFrame]
    values_ok: Callable[[], Column]
    #: Whether entities get new rows again and again, or keep the time of their first.
    entities_move: bool


PRICE = Feed(
    "price",
    price.flatten_prices,
    PRICE_BRONZE,
    PRICE_EVENTS,
    price.price_events,
    price.price_events_rejects,
    price.price_entities,
    price.price_values_ok,
    True,
)
POSITION = Feed(
    "position",
    position.flatten_positions,
    POSITION_BRONZE,
    POSITION_EVENTS,
    position.position_events,
    position.position_events_rejects,
    position.position_entities,
    position.position_values_ok,
    False,
)

REJECTS = StructType(
    [StructField(c, StringType()) for c in ["layer", "event_id", "entity_id", "event_occurred_timestamp", "reason"]]
)


class Layers:
    """The bronze, event and entity tables of one feed under a root folder.

    ``divide_by`` ('month' or 'day') partitions the bronze and event tables, and the
    entity table too if entities don't move in time, so that a load rewrites little
    of it; else entities are dealt out to ``buckets`` by their key.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed, divide_by: str = "month", buckets: int = 16):
        self.spark, self.root, self.feed = spark, root, feed
        raw = StructType(
            list(feed.bronze_schema.fields) + [StructField(c, StringType()) for c in price.BRONZE_RAW]
        )
        self.bronze = LayerTable(spark, f"{root}/bronze", raw, "event_id", divide_by=divide_by)
        self.events = LayerTable(spark, f"{root}/events", feed.events_schema, "event_id", divide_by=divide_by)
        self.entities = LayerTable(spark, f"{root}/entities", feed.events_schema, "entity_id", divide_by="key" if feed.entities_move else divide_by, buckets=buckets)
        self.rejects_path = f"{root}/rejects"

    def bronze_rows(self) -> DataFrame:
        return self.bronze.read().select(*self.feed.bronze_schema.fieldNames())

    def report_rejects(self, rows: DataFrame, layer: str) -> None:
        out = rows.select(
            F.lit(layer).alias("layer"),
            "event_id",
            "entity_id",
            F.col("event_occurred_timestamp").cast("string").alias("event_occurred_timestamp"),
            F.col("reason"),
        )
        known = self.rejects().select(*[F.col(c).alias(f"_{c}") for c in REJECTS.fieldNames()])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REJECTS.fieldNames()]
        out.distinct().join(known, same, "left_anti").write.mode("append").parquet(self.rejects_path)

    def rejects(self) -> DataFrame:
        if not path_exists(self.spark, self.rejects_path):
            return self.spark.createDataFrame([], REJECTS)
        return self.spark.read.schema(REJECTS).parquet(self.rejects_path)


def load_bronze(layers: Layers, staging: DataFrame, lookback: dt.timedelta | None = None) -> None:
    """One incremental bronze load from staging."""
    feed, cols = layers.feed, layers.feed.bronze_schema.fieldNames()
    mark = layers.bronze.mark()
    flat = feed.flatten(staging)
    layers.report_rejects(
        flat.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reason"), "bronze"
    )
    cand = price.bronze_candidates(flat, cols)
    if mark is None:
        layers.bronze.upsert(price.dedupe_bronze(cand, cols, keep_raw=True))
        return
    low = F.to_timestamp(F.lit(mark))
    if lookback is None:
        delta = price.dedupe_bronze(cand.where(F.col("_t") > low), cols, keep_raw=True)
        layers.bronze.upsert(delta)
        return
    window = cand.where(F.col("_t") > low - F.make_dt_interval(secs=F.lit(lookback.total_seconds())))
    matching = layers.bronze.matching(window.select(F.col("event_id").alias("_k")).distinct())
    ranked = price.dedupe_bronze(
        window.unionByName(price.stored_as_candidates(matching, cols)), cols, keep_raw=True
    )
    layers.bronze.upsert(ranked, replace_null_key=True)


def load_events(layers: Layers) -> None:
    """One incremental load of the typed event table from stored bronze."""
    mark = layers.events.mark()
    upstream = layers.bronze.newer_than(mark).select(*layers.feed.bronze_schema.fieldNames())
    rejects = layers.feed.type_rejects(upstream).withColumn("reason", F.lit("bad_value"))
    layers.report_rejects(rejects, "events")
    layers.events.upsert(layers.feed.type_rows(upstream))


def load_entities(layers: Layers) -> None:
    """One incremental load of the latest-per-entity table from stored events."""
    mark = layers.entities.mark()
    upstream = layers.events.newer_than(mark)
    layers.entities.upsert(layers.feed.latest(upstream))


def update_entities(layers: Layers, fresh: DataFrame, ids: DataFrame) -> None:
    """Bring the entity table in line with an event table that has just changed.

    ``ids`` (column ``_k``) are the event ids that were replaced or removed,
    ``fresh`` their current event rows.  Fresh rows are ranked with the stored
    winner of their entity.  Where that winner is one of ``ids``, a fresh row that
    ranks no lower takes its place, as the entity's other events rank below it;
    without such a row the entity is recomputed from its stored events, and removed
    when none remain.
    """
    latest, entities = layers.feed.latest, layers.entities
    same_entity, same_event = F.col("entity_id").eqNullSafe(F.col("_k")), F.col("event_id").eqNullSafe(F.col("_k"))
    with scratch_copy(latest(fresh), "newest") as newest:
        replaced = entities.read().join(ids, same_event, "left_semi").select(F.col("entity_id").alias("_k"), price.entity_rank().alias("_old"))
        ranks = newest.select("entity_id", price.entity_rank().alias("_new"))
        lower = replaced.join(ranks, same_entity, "left").where(F.col("_new").isNull() | (F.col("_new") < F.col("_old")))
        with scratch_copy(lower.select("_k").distinct(), "recomputed") as stale:
            others = newest.join(stale, same_entity, "left_anti")
            kept = entities.matching(others.select(F.col("entity_id").alias("_k"))).join(ids, same_event, "left_anti")
            delta = latest(others.unionByName(kept))
            if not stale.isEmpty():
                delta = delta.unionByName(latest(layers.events.read().join(stale, same_entity, "left_semi")))
            entities.upsert(delta, replace_null_key=True, delete_keys=stale)


def backfill_days(layers: Layers, staging: DataFrame, first: str | dt.date, last: str | dt.date) -> None:
    """Load the events of the days ``first`` to ``last`` again from all of staging.

    An event is loaded again if its stored row or its newest staged row falls on
    one of these days (UTC); stored rows of other events and those without an id
    stay as they are.  The event and entity tables follow.
    """
    feed, cols = layers.feed, layers.feed.bronze_schema.fieldNames()
    first, last = price.as_date(first), price.as_date(last)
    newest_of = lambda staged: price.dedupe_bronze(price.bronze_candidates(feed.flatten(staged), cols), cols, keep_raw=True)
    within = F.to_date("event_occurred_timestamp").between(first, last) & F.col("event_id").isNotNull()
    # No event of these days has its newest row before them, so earlier rows needn't be ranked.
    time = parse_event_time("event_occurred_timestamp")
    recent = staging.where(F.col("event_id").isNotNull() & (time.isNull() | (time >= price.day_start(first))))
    with scratch_copy(newest_of(recent), "backfill") as newest:
        touched = newest.where(within).select("event_id").union(layers.bronze.read().where(within).select("event_id"))
        with scratch_copy(touched.distinct().withColumnRenamed("event_id", "_k"), "backfill-ids") as ids:
            same = F.col("event_id") == F.col("_k")
            rows = newest.join(ids, same, "left_semi")
            # Except for stored events whose own row has left staging since.
            left = ids.join(newest.select("event_id"), same, "left_anti")
            if not left.isEmpty():
                rows = rows.unionByName(newest_of(staging.join(left, same, "left_semi")))
            layers.bronze.upsert(rows, delete_keys=ids)
            rows = rows.select(*cols)
            layers.report_rejects(feed.type_rejects(rows).withColumn("reason", F.lit("bad_value")), "events")
            layers.events.upsert(feed.type_rows(rows), delete_keys=ids)
            update_entities(layers, feed.type_rows(rows), ids)


def rebuild_latest_prices(layers: Layers) -> str:
    """Overwrite the gold latest-price table from the stored entity table."""
    path = f"{layers.root}/latest_prices"
    sinks.rebuild_table(price.latest_prices(layers.entities.read()), path)
    return path


def rebuild_weekly_report(layers: Layers, as_of: str | dt.date) -> str:
    """Overwrite the gold weekly report from the stored event table."""
    path = f"{layers.root}/weekly_daily_stats"
    sinks.rebuild_table(price.weekly_daily_stats(layers.events.read(), as_of), path)
    return path


def rebuild_price_gold(layers: Layers, as_of: str | dt.date) -> dict[str, str]:
    """Overwrite both gold reports from the stored silver tables."""
    return {"latest_prices": rebuild_latest_prices(layers), "weekly_daily_stats": rebuild_weekly_report(layers, as_of)}


def refresh_incremental(
    layers: Layers,
    staging: DataFrame,
    stop_after: str | None = None,
    lookback: dt.timedelta | None = None,
) -> None:
    """Bronze, then events, then entities; ``stop_after`` ends the run early."""
    load_bronze(layers, staging, lookback)
    if stop_after == "bronze":
        return
    load_events(layers)
    if stop_after == "events":
        return
    load_entities(layers)


def refresh_full(layers: Layers, staging: DataFrame, stop_after: str | None = None) -> None:
    """Rebuild bronze, events and entities from the whole staging input;
    ``stop_after`` ('bronze' or 'events') ends the rebuild early."""
    feed, cols = layers.feed, layers.feed.bronze_schema.fieldNames()
    flat = feed.flatten(staging)
    layers.report_rejects(
        flat.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reason"), "bronze"
    )
    layers.bronze.overwrite(price.dedupe_bronze(price.bronze_candidates(flat, cols), cols, keep_raw=True))
    if stop_after == "bronze":
        return
    bronze = layers.bronze_rows()
    layers.report_rejects(feed.type_rejects(bronze).withColumn("reason", F.lit("bad_value")), "events")
    layers.events.overwrite(feed.type_rows(bronze))
    if stop_after == "events":
        return
    layers.entities.overwrite(feed.latest(layers.events.read()))


def high_water_mark(table: DataFrame, time_col: str = "event_occurred_timestamp") -> str | None:
    """The greatest non-NULL event time of a table as text (one value to the driver)."""
    row = table.agg(F.date_format(F.max(time_col), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).first()
    return row["m"] if row else None


def build_layer(layers: Layers, staging: DataFrame, layer: str) -> None:
    """Store one layer ('bronze', 'events' or 'entities') built from the whole
    staging input, with the layers below it computed in the same plan rather
    than stored.  Rejected rows are reported aside; the typed rows are
    checkpointed once so events and their rejects share one deduplication."""
    feed, cols = layers.feed, layers.feed.bronze_schema.fieldNames()
    flat = feed.flatten(staging)
    layers.report_rejects(
        flat.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reason"), "bronze"
    )
    bronze = price.dedupe_bronze(price.bronze_candidates(flat, cols), cols, keep_raw=layer == "bronze")
    if layer == "bronze":
        layers.bronze.overwrite(bronze)
        return
    ok = feed.values_ok().alias("_ok")
    with scratch_copy(bronze.select("*", ok)) as flagged:
        layers.report_rejects(
            flagged.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("bad_value")), "events"
        )
        events = feed.type_rows(flagged.where(F.col("_ok")).drop("_ok"))
        if layer == "events":
            layers.events.overwrite(events)
        else:
            layers.entities.overwrite(feed.latest(events))


def late_rows(staging: DataFrame, target: DataFrame) -> DataFrame:
    """Staging rows an incremental bronze load would lose against ``target``:
    a JSON-object payload, event time NULL or at or before the target's mark,
    and an event id the target does not hold (a NULL id never matches).
    Without a mark nothing is lost."""
    mark = high_water_mark(target)
    if mark is None:
        return staging.limit(0)
    flat = price.flatten_prices(staging).where(F.col("_payload").isNotNull())
    lost = flat.where(F.col("_t").isNull() | (F.col("_t") <= F.to_timestamp(F.lit(mark))))
    ids = target.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    return lost.join(ids, "event_id", "left_anti").select(*staging.columns)
