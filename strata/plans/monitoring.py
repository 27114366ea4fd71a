"""Monitoring of staging and landed responses: load counts, fetch outcomes,
payload key profiles, the staging check summary and the quarantine of rows
the layers cannot load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import is_missing
from strata.functions.payload import payload_map
from strata.functions.times import parse_event_time, seconds_between
from strata.operators import quality
from strata.plans.position import flatten_positions, position_payload_ok
from strata.plans.price import flatten_prices, price_payload_ok
from strata.schemas import ENVELOPE, POSITION_PAYLOAD_KEYS, PRICE_PAYLOAD_KEYS

CHECK_NAMES = [
    "unique",
    "not_null",
    "freshness",
    "volume_anomalies",
    "freshness_anomalies",
    "schema_changes",
]
PAYLOAD_KEYS = {"price_staging": PRICE_PAYLOAD_KEYS, "position_staging": POSITION_PAYLOAD_KEYS}


def load_counts(staging: DataFrame, table_name: str) -> DataFrame:
    """Rows per load (source name and ingestion timestamp text)."""
    t = parse_event_time("event_occurred_timestamp")
    return staging.groupBy("_source_name", "_ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_event_ids"),
        F.count_if(F.col("event_id").isNull()).alias("n_null_ids"),
        F.min(t).alias("first_event"),
        F.max(t).alias("last_event"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Fetch outcomes per source, UTC fetch date and HTTP status (NULL = timeout)."""
    return responses.groupBy(
        "source_name", F.to_date("fetched_at").alias("fetch_date"), "status"
    ).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("body_bytes"),
    )


def payload_key_profile(staging: DataFrame, table_name: str) -> DataFrame:
    """Per top-level payload key: rows carrying it, rows with a missing value and
    the first and last event time it was seen."""
    entries = staging.select(
        F.explode(payload_map("entity")).alias("key_name", "value"),
        parse_event_time("event_occurred_timestamp").alias("t"),
    )
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count_if(is_missing("value")).alias("rows_none"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def staging_checks(
    spark: SparkSession,
    staging: DataFrame,
    table_name: str,
    as_of: str | dt.datetime = "2024-04-01 00:00:00",
) -> DataFrame:
    """The six declared checks on one staging table, one summary row each."""
    as_of_text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    as_of_day = dt.date.fromisoformat(as_of_text[:10])

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows", F.lit(None).cast("string").alias("_status")
        )

    def flagged(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count_if("is_anomaly").alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows", F.lit(None).cast("string").alias("_status")
        )

    fresh = quality.check_freshness(staging, table_name, as_of_text).select(
        F.lit("freshness").alias("check_name"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("long").alias("failing_rows"),
        F.col("status").alias("_status"),
    )
    parts = [
        counted("unique", quality.check_unique(staging)),
        counted("not_null", quality.check_not_null(staging)),
        fresh,
        flagged("volume_anomalies", quality.check_volume_anomalies(staging, as_of_day)),
        flagged("freshness_anomalies", quality.check_freshness_anomalies(staging, as_of_day)),
        counted(
            "schema_changes",
            quality.check_schema_changes(
                spark, staging, table_name, ENVELOPE, PAYLOAD_KEYS.get(table_name, [])
            ),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.coalesce(
        F.col("_status"), F.when(F.col("failing_rows") == 0, "pass").otherwise("fail")
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        status.alias("status"),
        F.col("failing_rows").cast("long").alias("failing_rows"),
    )


def quarantine(staging: DataFrame, table_name: str) -> DataFrame:
    """Staging rows the layers cannot load, with the first reason that applies:
    'bad_json', 'bad_time' or 'bad_value'."""
    if table_name == "position_staging":
        flat, values_ok = flatten_positions(staging), position_payload_ok()
    else:
        flat, values_ok = flatten_prices(staging), price_payload_ok()
    reason = F.coalesce(F.col("_reject"), F.when(~values_ok, F.lit("bad_value")))
    return flat.select(
        F.lit(table_name).alias("table_name"),
        "event_id",
        "entity_id",
        "entity",
        "event_occurred_timestamp",
        "_ingestion_timestamp",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def coin_staleness(
    staging: DataFrame,
    as_of: str | dt.datetime = "2024-04-01 00:00:00",
    warn_after_s: int = quality.WARN_AFTER_S,
    error_after_s: int = quality.ERROR_AFTER_S,
) -> DataFrame:
    """Freshness per coin: age of each coin's newest quote at ``as_of``, graded
    like the table freshness check (pass up to 6 h, warn up to 24 h, else
    error).  A coin can go stale while the feed as a whole stays fresh."""
    as_of_text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    p = payload_map("entity")
    newest = (
        staging.select(p["coin_name"].alias("coin_name"), parse_event_time("event_occurred_timestamp").alias("t"))
        .where(F.col("coin_name").isNotNull())
        .groupBy("coin_name")
        .agg(F.max("t").alias("newest"))
    )
    age = seconds_between(F.to_timestamp(F.lit(as_of_text)), F.col("newest"))
    status = (
        F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_seconds") <= warn_after_s, "pass")
        .when(F.col("age_seconds") <= error_after_s, "warn")
        .otherwise("error")
    )
    return newest.select("coin_name", "newest", age.alias("age_seconds")).withColumn("status", status)


def exchange_directory_changes(responses: DataFrame) -> DataFrame:
    """Exchanges added to or removed from the directory between consecutive
    landed lists.

    Lists are the successful exchange-directory responses whose body is a
    JSON array, ordered by fetch time (then response id); each is compared
    with the one before it, as a set of exchange ids.  The first list has no
    predecessor and reports nothing.  The list ordering runs on one row per
    landed list; the comparison is a join on (list number, exchange id).
    """
    lists = responses.where(
        (F.col("source_name") == "exchange_directory")
        & (F.col("status") == 200)
        & F.col("body").rlike(r"^\s*\[")
    ).select(
        "response_id",
        "fetched_at",
        F.from_json("body", "array<struct<id:string,name:string>>").alias("_items"),
    ).where(F.col("_items").isNotNull())
    order = Window.orderBy("fetched_at", "response_id")  # one row per landed list
    seq = lists.select("response_id", "fetched_at", F.row_number().over(order).alias("k"))
    items = (
        lists.select("response_id", F.explode("_items").alias("_x"))
        .select("response_id", F.col("_x.id").alias("exchange_id"), F.col("_x.name").alias("name"))
        .join(seq, "response_id")
        .groupBy("k", "exchange_id")
        .agg(F.max("name").alias("name"))
    )
    previous = items.select(
        (F.col("k") + 1).alias("_k"), F.col("exchange_id").alias("_id"), F.col("name").alias("_prev_name"), F.lit(True).alias("_was")
    )
    current = items.withColumn("_is", F.lit(True))
    same = (F.col("k") == F.col("_k")) & F.col("exchange_id").eqNullSafe(F.col("_id"))
    diff = current.join(previous, same, "full_outer").select(
        F.coalesce("k", "_k").alias("k"), F.coalesce("exchange_id", "_id").alias("exchange_id"),
        "name", "_prev_name", "_was", "_is",
    ).where(F.col("k") > 1)
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
    times = seq.select(
        "k", "fetched_at", F.lag("fetched_at").over(order).alias("previous_fetched_at")
    )
    return diff.where(change.isNotNull()).join(times, "k").select(
        "fetched_at",
        "previous_fetched_at",
        "exchange_id",
        change.alias("change"),
        F.coalesce("name", "_prev_name").alias("name"),
    )
