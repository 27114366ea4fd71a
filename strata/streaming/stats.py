"""Daily price statistics by watermark over streamed events.

Each micro-batch brings the event table up to date.  The watermark is the
newest ``last_updated`` seen minus the allowed delay.  Once it has passed a day,
that day's statistics are computed from the event table and stored as one
partition; a later correction computes and replaces the day again.  An event
quoted more than the delay before the newest quote of earlier loads is left out.
:func:`close_days` stores the remaining days when the stream has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from strata.plans import price
from strata.plans.refresh import PRICE, Layers
from strata.plans.store import replace_partitions
from strata.schemas import DAILY_STATS
from strata.session import path_exists, scratch_copy
from strata.streaming.common import BATCH, max_before, read_batches, write_batch
from strata.streaming.tables import upsert_events_batch

# The newest quote of each load, and the days that each micro-batch changed.
LOADS = StructType([StructField("_ingestion_timestamp", TimestampType()), StructField("newest", TimestampType())])
DAYS = StructType([StructField("report_date", DateType())])


class DailyStats:
    """The tables of one stream of statistics under ``root``."""

    def __init__(self, spark: SparkSession, root: str, delay: dt.timedelta):
        self.spark = spark
        self.delay = F.make_dt_interval(secs=F.lit(delay.total_seconds()))
        self.layers = Layers(spark, f"{root}/layers", PRICE)
        self.loads_path = f"{root}/loads"
        self.days_path = f"{root}/days"
        self.stats_path = f"{root}/daily_stats"

    def loads(self) -> DataFrame:
        return read_batches(self.spark, self.loads_path, LOADS, keep_batch=True)

    def days(self, where: str = "true") -> set[dt.date]:
        """Days that micro-batches changed: at most one value per calendar day."""
        known = read_batches(self.spark, self.days_path, DAYS, keep_batch=True).where(where)
        return {r[0] for r in known.select("report_date").distinct().collect()}

    def horizon(self, last_batch: int | None = None) -> dt.date:
        """The first day that the watermark had not passed after a micro-batch."""
        loads = self.loads() if last_batch is None else self.loads().where(F.col(BATCH) <= last_batch)
        return loads.agg(F.to_date(F.max("newest") - self.delay)).first()[0] or dt.date.min

    def store_days(self, days: set[dt.date]) -> None:
        """Compute the statistics of some days from the event table and store them."""
        if not days:
            return
        quoted = F.col("last_updated")
        within = (quoted >= price.day_start(min(days))) & (quoted < price.day_start(max(days) + dt.timedelta(days=1)))
        events = self.layers.events.read().where(within & F.to_date(quoted).isin(list(days)))
        ranked = max_before(events, self.loads(), "newest", "_ingestion_timestamp")
        on_time = ranked.where(F.col("_prior_max").isNull() | (quoted >= F.col("_prior_max") - self.delay))
        with scratch_copy(price.daily_price_stats(on_time), "daily-stats") as stats:
            replace_partitions(stats.hint("rebalance", "report_date"), self.stats_path, "report_date", list(days))

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.stats_path):
            return self.spark.createDataFrame([], DAILY_STATS)
        return self.spark.read.schema(DAILY_STATS).parquet(self.stats_path).select(*DAILY_STATS.fieldNames())


def _quote_days(events: DataFrame) -> DataFrame:
    return events.select(F.to_date("last_updated").alias("report_date")).where("report_date is not null")


def stats_batch(state: DailyStats, batch: DataFrame, batch_id: int) -> None:
    changed: set[dt.date] = state.days(f"{BATCH} = {batch_id}")

    def note(candidates: DataFrame, known: DataFrame) -> None:
        """Store each load's newest quote and the days that change.  This comes before
        the events change, so that a batch repeated after a stop still knows the days
        its events have left."""
        rows = PRICE.type_rows(price.finish_bronze(candidates, PRICE.bronze_schema.fieldNames()))
        quoted = rows.groupBy("_ingestion_timestamp", F.to_date("last_updated").alias("report_date")).agg(F.max("last_updated").alias("newest"))
        with scratch_copy(quoted, "quoted") as quoted:
            write_batch(quoted.groupBy("_ingestion_timestamp").agg(F.max("newest").alias("newest")), state.loads_path, batch_id)
            days = quoted.select("report_date").where("report_date is not null")
            changed.update(r[0] for r in days.union(_quote_days(state.layers.events.matching(known))).distinct().collect())
        write_batch(state.spark.createDataFrame([(d,) for d in changed], DAYS), state.days_path, batch_id)

    upsert_events_batch(state.layers, batch, note)
    before, now = state.horizon(batch_id - 1), state.horizon(batch_id)
    state.store_days({d for d in state.days() if d < now and (d in changed or d >= before)})


def stats_writer(stream: DataFrame, state: DailyStats, checkpoint: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: stats_batch(state, df, batch_id)
    )


def close_days(state: DailyStats) -> DataFrame:
    """Store the days still open once the stream has ended; returns all days."""
    horizon = state.horizon()
    state.store_days({d for d in state.days() if d >= horizon})
    return state.read()
