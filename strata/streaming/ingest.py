"""Continuous ingest: newly landed API responses mapped into the staging
table of each feed, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strata.plans.ingest import FEEDS, map_feed
from strata.schemas import ENVELOPE
from strata.streaming.common import read_batches, write_batch


def ingest_batch(responses: DataFrame, batch_id: int, staging_root: str) -> None:
    """Map one micro-batch of responses into every feed's staging table."""
    for feed, (_, _, table) in FEEDS.items():
        write_batch(map_feed(responses, feed), f"{staging_root}/{table}", batch_id)


def ingest_writer(stream: DataFrame, staging_root: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer appending each batch's envelopes to the feeds' staging tables.

    Rows are stored under their batch id; a batch replayed after a restart
    replaces its own rows, so each response contributes exactly once.
    """
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, staging_root)
    )


def ingested_rows(spark: SparkSession, staging_root: str) -> DataFrame:
    """Every row the stream appended, with ``staging_table`` naming its table."""
    out = None
    for _, (_, _, table) in FEEDS.items():
        rows = read_batches(spark, f"{staging_root}/{table}", ENVELOPE).select(
            F.lit(table).alias("staging_table"), *ENVELOPE.fieldNames()
        )
        out = rows if out is None else out.unionByName(rows)
    return out
