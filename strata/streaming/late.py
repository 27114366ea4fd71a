"""Late-row detection as staging rows stream in.

A row is late when its event time is more than ``delay`` before the greatest
event time of rows ingested strictly earlier (by ingestion timestamp text).
The greatest time seen so far is carried between micro-batches in a small
state table keyed by batch id, so replays recompute the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.functions.times import parse_event_time, seconds_between
from strata.schemas import ENVELOPE, ENVELOPE_COLUMNS
from strata.streaming.common import carried_max, max_before, read_batches, record_max, write_batch

LATE_ROWS = StructType(list(ENVELOPE.fields) + [StructField("lag_seconds", DoubleType())])


def late_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, delay: dt.timedelta
) -> None:
    rows = batch.withColumn("_t", parse_event_time("event_occurred_timestamp"))
    carried = carried_max(spark, f"{root}/_state", batch_id)
    rows = max_before(rows, rows, "_t", "_ingestion_timestamp", carried)
    limit = F.col("_prior_max") - F.make_dt_interval(secs=F.lit(delay.total_seconds()))
    late = rows.where(F.col("_t").isNotNull() & F.col("_prior_max").isNotNull() & (F.col("_t") < limit))
    write_batch(
        late.select(*ENVELOPE_COLUMNS, seconds_between(F.col("_prior_max"), F.col("_t")).alias("lag_seconds")),
        f"{root}/late_rows",
        batch_id,
    )
    newest = rows.agg(F.date_format(F.max("_t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    record_max(spark, f"{root}/_state", batch_id, max(filter(None, [newest, carried]), default=None))


def late_writer(
    stream: DataFrame, root: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(hours=1)
) -> DataStreamWriter:
    """A stream writer sending late rows to the side table ``<root>/late_rows``."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: late_batch(df.sparkSession, df, batch_id, root, delay)
    )


def late_rows_table(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/late_rows", LATE_ROWS)
