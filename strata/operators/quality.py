"""Data-quality checks on staging tables.  Each returns a DataFrame.

Anomaly checks reduce the table to one row per calendar day (or per hour of
arrivals) before any un-partitioned window, so the single-task steps are
bounded by the length of the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.payload import payload_map
from strata.functions.times import parse_event_time, seconds_between

WARN_AFTER_S = 6 * 3600
ERROR_AFTER_S = 24 * 3600


def check_unique(staging: DataFrame, key: str = "event_id") -> DataFrame:
    """Non-null keys occurring in two or more rows, with their row count."""
    return (
        staging.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(staging: DataFrame, key: str = "event_id") -> DataFrame:
    """Every row whose key is NULL, unchanged."""
    return staging.where(F.col(key).isNull())


def _ts(value: str | dt.datetime) -> Column:
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.to_timestamp(F.lit(text))


def check_freshness(
    staging: DataFrame,
    table_name: str,
    as_of: str | dt.datetime = "2024-04-01 00:00:00",
    warn_after_s: int = WARN_AFTER_S,
    error_after_s: int = ERROR_AFTER_S,
) -> DataFrame:
    """Age of the newest parsable event time at ``as_of``: pass, warn or error.

    Bounds are inclusive for the better grade: 6 h is a pass, 6 h 1 s a warning,
    24 h a warning and 24 h 1 s an error; a table with no parsable time errs.
    """
    newest = staging.agg(F.max(parse_event_time("event_occurred_timestamp")).alias("newest"))
    age = seconds_between(_ts(as_of), F.col("newest"))
    status = (
        F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_seconds") <= warn_after_s, "pass")
        .when(F.col("age_seconds") <= error_after_s, "warn")
        .otherwise("error")
    )
    return (
        newest.select(F.lit(table_name).alias("table_name"), "newest", age.alias("age_seconds"))
        .withColumn("status", status)
    )


def _every_day(per_day: DataFrame, last_day: dt.date) -> DataFrame:
    """Rows of ``per_day`` (one for each ``day`` that has any) once more for each day up to
    the next row's, or up to ``last_day``; ``given`` tells the row's own day from the others.

    The gaps are filled from the rows themselves, so what they are made of is read once.
    """
    following = F.lead("day").over(Window.orderBy("day"))  # one row per day
    until = per_day.withColumn("_until", F.least(F.date_sub(following, 1), F.lit(last_day)))
    days = F.when(F.col("day") <= F.col("_until"), F.sequence("day", "_until"))
    filled = until.withColumn("_date", F.explode(days)).withColumn("given", F.col("_date") == F.col("day"))
    return filled.drop("day", "_until").withColumnRenamed("_date", "day")


def _score(daily: DataFrame, value: str, two_sided: bool, lookback: int = 14, min_days: int = 7) -> DataFrame:
    """Z-score of ``value`` against the previous ``lookback`` days (one row per day)."""
    w = Window.orderBy("day").rowsBetween(-lookback, -1)  # one row per calendar day
    v = F.col(value).cast("double")
    scored = daily.select(
        "*",
        F.avg(v).over(w).alias("_mean"),
        F.stddev_samp(v).over(w).alias("_sd"),
        F.count(v).over(w).alias("_n"),
    )
    enough = F.col("_n") >= min_days
    mean = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    z = F.when(enough & (F.col("_sd") != 0), (v - F.col("_mean")) / F.col("_sd"))
    if two_sided:
        flagged = F.when(F.col("_sd") == 0, v != F.col("_mean")).otherwise(F.abs(z) > 3)
    else:
        flagged = F.when(F.col("_sd") == 0, v > F.col("_mean")).otherwise(z > 3)
    return scored.select(
        *daily.columns,
        mean.alias("baseline_mean"),
        sd.alias("baseline_stddev"),
        z.alias("z_score"),
        F.when(enough, F.coalesce(flagged, F.lit(False))).otherwise(False).alias("is_anomaly"),
    )


def check_volume_anomalies(staging: DataFrame, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    """Daily row counts scored against the previous 14 days (|z| > 3 flags).

    Days run from the earliest parsable event date through ``as_of`` minus one,
    empty days counting 0; fewer than 7 earlier days leaves a day unscored.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    days = staging.select(F.to_date(parse_event_time("event_occurred_timestamp")).alias("day")).where(
        F.col("day").isNotNull()
    )
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))
    daily = _every_day(counts, as_of - dt.timedelta(days=1)).select(
        "day", F.when(F.col("given"), F.col("row_count")).otherwise(0).cast("long").alias("row_count")
    )
    return _score(daily, "row_count", two_sided=True)


def check_freshness_anomalies(staging: DataFrame, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    """Longest silence per day scored against the previous 14 days (z > 3 flags).

    A day's gap is the greatest of: each arrival's distance to the latest
    strictly earlier arrival, and the distance from the latest arrival before
    the next midnight to that midnight.  Arrivals are distinct parsed times.
    Gaps are found within each minute, then between the minutes of a day, then
    between days, so no task sorts more than a minute's arrivals.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    arrivals = staging.select(parse_event_time("event_occurred_timestamp").alias("a")).where(F.col("a").isNotNull()).distinct()
    spans = arrivals.select(F.date_trunc("minute", "a").alias("span"), "a", F.col("a").alias("z"), F.lit(None).cast("double").alias("gap"))

    def joined(spans: DataFrame, within: Window, span: Column) -> DataFrame:
        """One row for each longer span: first and last arrival, and longest gap."""
        since = seconds_between(F.col("a"), F.lag("z").over(within.orderBy("a")))
        found = spans.withColumn("gap", F.greatest("gap", since)).groupBy("span")
        return found.agg(F.min("a").alias("a"), F.max("z").alias("z"), F.max("gap").alias("gap")).withColumn("span", span)

    days = joined(joined(spans, Window.partitionBy("span"), F.to_date("span")), Window.partitionBy("span"), F.col("span"))
    since = seconds_between(F.col("a"), F.lag("z").over(Window.orderBy("span")))  # one row per day
    per_day = days.select(F.col("span").alias("day"), F.greatest("gap", since).alias("arrival_gap"), F.col("z").alias("last_a"))
    daily = _every_day(per_day, as_of - dt.timedelta(days=1))
    midnight = F.to_timestamp(F.date_add("day", 1))
    gap = F.greatest(F.when(F.col("given"), F.col("arrival_gap")), seconds_between(midnight, F.col("last_a")))
    return _score(daily.select("day", gap.alias("max_gap_seconds")), "max_gap_seconds", two_sided=False)


def check_schema_changes(
    spark: SparkSession,
    staging: DataFrame,
    table_name: str,
    baseline_columns: StructType,
    baseline_keys: list[str],
) -> DataFrame:
    """Columns and payload keys added, removed or retyped against a baseline.

    Payload keys are reported as 'entity.<key>' with no types; a key seen in
    any JSON-object payload is current.
    """
    base_cols = [(f.name, f.dataType.simpleString()) for f in baseline_columns.fields]
    cur_cols = [(f.name, f.dataType.simpleString()) for f in staging.schema.fields]
    cols = spark.createDataFrame(
        [(n, t, None) for n, t in base_cols], "column_name string, baseline_type string, _x string"
    ).drop("_x")
    current_cols = spark.createDataFrame(cur_cols, "column_name string, current_type string")
    col_diff = cols.join(current_cols, "column_name", "full_outer").select(
        "column_name",
        F.when(F.col("baseline_type").isNull(), "added")
        .when(F.col("current_type").isNull(), "removed")
        .when(F.col("baseline_type") != F.col("current_type"), "retyped")
        .alias("change"),
        "baseline_type",
        "current_type",
    )
    base_keys = spark.createDataFrame([(k,) for k in baseline_keys], "key string").withColumn(
        "_base", F.lit(True)
    )
    cur_keys = (
        staging.select(F.explode(F.map_keys(payload_map("entity"))).alias("key"))
        .distinct()
        .withColumn("_cur", F.lit(True))
    )
    key_diff = base_keys.join(cur_keys, "key", "full_outer").select(
        F.concat(F.lit("entity."), F.col("key")).alias("column_name"),
        F.when(F.col("_base").isNull(), "added").when(F.col("_cur").isNull(), "removed").alias("change"),
        F.lit(None).cast("string").alias("baseline_type"),
        F.lit(None).cast("string").alias("current_type"),
    )
    return (
        col_diff.unionByName(key_diff)
        .where(F.col("change").isNotNull())
        .select(F.lit(table_name).alias("table_name"), "column_name", "change", "baseline_type", "current_type")
    )
