"""Stateful upserts of the layer tables as staging rows stream in.

Each micro-batch is parsed and typed like a full load.  Rows whose key is stored
already are ranked together with the stored ones before the upsert, so a late or
replayed batch can never replace a newer stored row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strata.plans import price
from strata.plans.refresh import Layers, update_entities
from strata.session import scratch_copy
from strata.streaming.common import spread


@contextmanager
def _known_ids(layers: Layers, rows: DataFrame) -> Iterator[DataFrame]:
    """The event ids of ``rows`` (column ``_k``) that occur there again or in the stored
    bronze table.  They are found by hashes; an id may be among them without need."""
    mark = lambda df, new: df.select(F.xxhash64("event_id").alias("_h"), F.lit(new).alias("_new"))
    found = mark(rows, 1).unionByName(mark(layers.bronze.read(), 0)).groupBy("_h").agg(F.count("*").alias("_n"), F.sum("_new").alias("_new"))
    with scratch_copy(found.where("_n > 1 and _new > 0").select("_h"), "known-hashes") as hashes:
        ids = rows.select(F.col("event_id").alias("_k")).join(hashes, F.xxhash64("_k") == F.col("_h"), "left_semi")
        with scratch_copy(ids.distinct(), "known-ids") as known:
            yield known


@contextmanager
def current_events(
    layers: Layers, batch: DataFrame, before: Callable[[DataFrame, DataFrame], None] | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Bring the bronze and event tables up to date with one micro-batch.

    Gives the batch's current typed event rows and those of its event ids (column
    ``_k``) that may have been stored before, for the length of a ``with`` block.  Only
    rows of such ids are ranked with the stored ones; all others are new and are
    appended.  A batch repeated after a stop finds its rows stored and ranks them again.
    An event whose newest copy fails typing leaves the event table.  ``before`` is called
    with the batch's bronze candidates and those ids while the tables are still unchanged.
    """
    feed, cols = layers.feed, layers.feed.bronze_schema.fieldNames()
    with scratch_copy(feed.flatten(spread(batch)).drop("_payload"), "batch") as flat:
        layers.report_rejects(flat.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reason"), "bronze")
        rows = price.bronze_candidates(flat, cols)
        with _known_ids(layers, rows) as known:
            if before is not None:
                before(rows, known)
            same = F.col("event_id").eqNullSafe(F.col("_k"))
            stored = price.stored_as_candidates(layers.bronze.matching(known), cols)
            ranked = price.dedupe_bronze(rows.join(known, same, "left_semi").unionByName(stored), cols, keep_raw=True)
            fresh = price.finish_bronze(rows.join(known, same, "left_anti"), cols, keep_raw=True)
            with scratch_copy(ranked, "ranked") as winners:
                layers.bronze.upsert(winners, replace_null_key=True)
                layers.bronze.append(fresh)
                winners, fresh = winners.select(*cols), fresh.select(*cols)
                rejected = feed.type_rejects(winners)
                both = rejected.unionByName(feed.type_rejects(fresh))
                layers.report_rejects(both.withColumn("reason", F.lit("bad_value")), "events")
                layers.events.upsert(feed.type_rows(winners), replace_null_key=True, delete_keys=rejected.select("event_id"))
                layers.events.append(feed.type_rows(fresh))
                yield feed.type_rows(winners).unionByName(feed.type_rows(fresh)), known


def upsert_events_batch(
    layers: Layers, batch: DataFrame, before: Callable[[DataFrame, DataFrame], None] | None = None
) -> None:
    """Bronze and typed event tables kept current from one micro-batch."""
    with current_events(layers, batch, before):
        pass


def upsert_entities_batch(layers: Layers, batch: DataFrame) -> None:
    """Latest-per-entity table kept current from one micro-batch.

    The batch first updates the bronze and event tables, so an event id seen
    under two entities counts once, as in a full load.
    """
    with current_events(layers, batch) as (fresh, ids):
        update_entities(layers, fresh, ids)


def events_writer(
    stream: DataFrame, layers: Layers, checkpoint: str
) -> DataStreamWriter:
    """A stream writer keeping the bronze and event tables of ``layers`` current."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: upsert_events_batch(layers, df)
    )


def entities_writer(
    stream: DataFrame, layers: Layers, checkpoint: str
) -> DataStreamWriter:
    """A stream writer keeping the entity table of ``layers`` current."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: upsert_entities_batch(layers, df)
    )
