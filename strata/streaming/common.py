"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.session import path_exists

BATCH = "_batch_id"


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch dealt out evenly to all cores.  It often comes in few compressed
    files, each of which one task would parse whole."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing a replayed batch."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType, keep_batch: bool = False) -> DataFrame:
    """All micro-batch outputs of a side table (no rows before the first one)."""
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    stored = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    return stored if keep_batch else stored.drop(BATCH)


def carried_max(spark: SparkSession, state_path: str, batch_id: int) -> str | None:
    """Greatest value recorded by batches before ``batch_id`` (as text)."""
    state = read_batches(spark, state_path, StructType([StructField("value", StringType())]), keep_batch=True)
    return state.where(F.col(BATCH) < batch_id).agg(F.max("value")).first()[0]


def record_max(spark: SparkSession, state_path: str, batch_id: int, value: str | None) -> None:
    df = spark.createDataFrame([(value,)], "value string")
    write_batch(df, state_path, batch_id)


def max_before(
    df: DataFrame, seen: DataFrame, value: str, order: str, carried: str | None = None
) -> DataFrame:
    """Add ``_prior_max`` to ``df``: the greatest ``value`` among rows of ``seen``
    whose ``order`` is strictly smaller, including ``carried`` from earlier batches.

    ``order`` is a time or its text.  Running maxima are taken within each day
    and then over days, so no task sees more than a day's loads or one row a day.
    """
    per_load = seen.groupBy(order).agg(F.max(value).alias("_newest"))
    per_load = per_load.withColumn("_day", F.substring(F.col(order).cast("string"), 1, 10))
    per_day = per_load.groupBy("_day").agg(F.max("_newest").alias("_newest"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.select("_day", F.max("_newest").over(earlier.orderBy("_day")).alias("_days_max"))
    loads = per_load.select(order, "_day", F.max("_newest").over(earlier.partitionBy("_day").orderBy(order)).alias("_loads_max"))
    prior = F.greatest("_days_max", "_loads_max", F.to_timestamp(F.lit(carried)))
    return df.join(loads.join(days, "_day").select(order, prior.alias("_prior_max")), order, "left")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
