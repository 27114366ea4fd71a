"""Alerts on price moves as quotes stream in.

Quotes that were ingested together are one arrival.  The newest quote of an arrival
becomes its coin's current one if it is later than the current one.  More rows of the
newest arrival may come with the next micro-batch, so that arrival stays open: its
quotes are stored apart, with the alerts they give so far, and are judged again in
each batch until a later arrival is seen.  All that a batch stores is under its batch
id, so a replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from strata.functions.numbers import to_decimal
from strata.plans import price
from strata.schemas import MONEY, PRICE_BRONZE
from strata.session import scratch_copy
from strata.streaming.common import BATCH, read_batches, spread, write_batch

ALERTS = StructType(
    [
        StructField("entity_id", StringType()),
        StructField("event_occurred_timestamp", TimestampType()),
        StructField("event_id", StringType()),
        StructField("previous_price", MONEY),
        StructField("coin_price", MONEY),
        StructField("change_percent", DoubleType()),
    ]
)
CURRENT = "entity_id string, quote struct<t: timestamp, coin_price: decimal(20,2)>"
ARRIVAL = "_ingestion_timestamp"
OPEN = f"entity_id string, event_id string, {ARRIVAL} string, quote struct<t: timestamp, coin_price: decimal(20,2)>"
OPEN_ALERT = "previous_price decimal(20,2), change_percent double"


def _usable(batch: DataFrame) -> DataFrame:
    """The quotes that can be compared: coin, event id, arrival and ``quote``."""
    rows = price.finish_bronze(price.bronze_candidates(price.flatten_prices(spread(batch)), PRICE_BRONZE.fieldNames()), PRICE_BRONZE.fieldNames())
    quote = F.struct(F.col("event_occurred_timestamp").alias("t"), to_decimal("coin_price", 20, 2).alias("coin_price"))
    typed = rows.where(price.price_values_ok()).select("entity_id", "event_id", ARRIVAL, quote.alias("quote"))
    return typed.where("quote.t is not null and quote.coin_price > 0")


def _newest(quotes: DataFrame) -> DataFrame:
    """The newest quote of each coin and arrival."""
    order = F.struct("quote.t", "event_id", "quote.coin_price")
    found = quotes.groupBy("entity_id", ARRIVAL).agg(F.max(order).alias("r"))
    return found.select("entity_id", "r.event_id", ARRIVAL, F.struct("r.t", "r.coin_price").alias("quote"))


def _open_arrival(spark: SparkSession, root: str, before: int | None = None) -> tuple[int | None, DataFrame]:
    """The last batch (``before`` a given one) that stored quotes, and the arrival it left open."""
    stored = read_batches(spark, f"{root}/_open", StructType.fromDDL(f"{OPEN}, {OPEN_ALERT}"), keep_batch=True)
    if before is not None:
        stored = stored.where(F.col(BATCH) < before)
    last = stored.agg(F.max(BATCH)).first()[0]
    return last, stored.where(F.col(BATCH) == F.lit(last)).drop(BATCH)


def _with_prior(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``prior``, the greatest quote of the coin's earlier arrivals and of
    ``current``.  Maxima run within each day and then over days, so that no task
    sorts more than a day's arrivals of one coin."""
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    dated = rows.withColumn("_day", F.substring(ARRIVAL, 1, 10))
    days = dated.groupBy("entity_id", "_day").agg(F.max("quote").alias("_quote"))
    days = days.select("entity_id", "_day", F.max("_quote").over(earlier.partitionBy("entity_id").orderBy("_day")).alias("_before"))
    today = F.max("quote").over(earlier.partitionBy("entity_id", "_day").orderBy(ARRIVAL))
    joined = dated.withColumn("_today", today).join(days, ["entity_id", "_day"])
    joined = joined.join(current.select("entity_id", F.col("quote").alias("_current")), "entity_id", "left")
    return joined.select(*rows.columns, F.greatest("_today", "_before", "_current").alias("prior"))


def alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, percent: float) -> None:
    """Append the alerts of the arrivals that one micro-batch closes, and store the
    quotes it left current and the arrival it left open."""
    stored = read_batches(spark, f"{root}/_current", StructType.fromDDL(CURRENT), keep_batch=True).where(F.col(BATCH) < batch_id)
    _, waiting = _open_arrival(spark, root, batch_id)
    quotes = _usable(batch).unionByName(waiting.drop("previous_price", "change_percent"))
    with (
        scratch_copy(stored.groupBy("entity_id").agg(F.max("quote").alias("quote")), "current") as current,
        scratch_copy(_newest(quotes), "arrivals") as arrivals,
    ):
        is_open = F.col(ARRIVAL).eqNullSafe(F.lit(arrivals.agg(F.max(ARRIVAL)).first()[0]))
        later = F.col("prior").isNull() | (F.col("quote.t") > F.col("prior.t"))
        with scratch_copy(_with_prior(arrivals, current).where(later).drop("prior"), "replacements") as changed:
            before, after = F.col("prior.coin_price"), F.col("quote.coin_price")
            moved = (after - before) * 100
            alerts = _with_prior(changed, current).where(F.abs(moved) >= before * F.lit(str(percent)).cast("decimal(9,4)"))
            alerts = alerts.select(
                "entity_id",
                "event_id",
                ARRIVAL,
                "quote",
                before.alias("previous_price"),
                (moved.cast("double") / before.cast("double")).alias("change_percent"),
            )
            write_batch(_as_alerts(alerts.where(~is_open)), f"{root}/alerts", batch_id)
            write_batch(changed.where(~is_open).groupBy("entity_id").agg(F.max("quote").alias("quote")), f"{root}/_current", batch_id)
            so_far = alerts.where(is_open).select("entity_id", "previous_price", "change_percent")
            write_batch(arrivals.where(is_open).join(so_far, "entity_id", "left"), f"{root}/_open", batch_id)


def _as_alerts(rows: DataFrame) -> DataFrame:
    quote = F.col("quote.t").alias("event_occurred_timestamp"), F.col("quote.coin_price").alias("coin_price")
    return rows.select("*", *quote).select(*ALERTS.fieldNames())


def alerts_writer(stream: DataFrame, root: str, checkpoint: str, percent: float = 10) -> DataStreamWriter:
    """A stream writer appending to the alert table each move of a coin's price by
    at least ``percent`` percent since its previous quote."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: alert_batch(df.sparkSession, df, batch_id, root, percent)
    )


def alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far: those appended, and those of the arrival still open.  A
    batch counts once it has stored its open arrival, which it does last."""
    last, waiting = _open_arrival(spark, root)
    closed = read_batches(spark, f"{root}/alerts", ALERTS, keep_batch=True).where(F.col(BATCH) <= F.lit(last)).drop(BATCH)
    return closed.unionByName(_as_alerts(waiting.where("previous_price is not null")))
