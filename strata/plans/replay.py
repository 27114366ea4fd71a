"""Replaying the daily incremental bronze load once per ingestion date, as a
single distributed job.

Running one load per date in order (mark, filter, keep newest per id, upsert)
is N sequential jobs.  Its outcome follows from the marks alone:

* Until the stored table first holds a non-NULL event time (run k0), every
  run has no mark and reloads all rows seen so far.
* Run k0 + 1 uses the mark M0 left by run k0.
* Every later run k uses max(M0, G(k-1)), where G(k-1) is the greatest event
  time ingested on earlier dates; so it can only load rows ingested on its own
  date.

Hence each row's last run is known from its own date, time and those scalars,
and the final row of an event id is the newest row among those of its last
run.  A NULL id never matches in an upsert, so the NULL-id group keeps one row
for every run that loaded one.  Runs are named by their dates.  Only the dates, k0
and M0 reach the driver, and the two scalars are found in the first dates alone.  The
table of marks (one row per ingestion date) is the only input of un-partitioned
windows; it is sent to all tasks, so that staged rows are shuffled only to be ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key
from strata.plans import price
from strata.plans.refresh import PRICE, Feed


def _rank_struct(columns: list[str]) -> Column:
    """A struct whose maximum is the bronze winner, carrying the row."""
    tail = [c for c in columns if c not in ("event_occurred_timestamp",)]
    return F.struct(
        F.col("_t").isNull().alias("_tnull"),
        F.col("_t"),
        F.col("_ingestion_timestamp").alias("_it"),
        F.col("entity"),
        F.col("entity_id").alias("_eid"),
        F.col("_source_name").alias("_sn"),
        F.col("_source_path").alias("_sp"),
        F.col("_eot_text"),
        *[F.col(c) for c in tail],
    )


def _unpack(df: DataFrame, best: str, columns: list[str], keep_raw: bool) -> DataFrame:
    cols = [
        F.col(f"{best}._t").alias(c) if c == "event_occurred_timestamp" else F.col(f"{best}.{c}").alias(c)
        for c in columns
    ]
    if keep_raw:
        cols += [F.col(f"{best}.entity").alias("_entity"), F.col(f"{best}._eot_text").alias("_eot_text")]
    return df.select(*cols)


def _first_mark(cand: DataFrame, days: list[str]) -> tuple[int | None, str | None]:
    """The first run (its place in ``days``) that leaves a non-NULL event time in the
    table, and the greatest one it leaves; None when no run does.

    What a run leaves depends on earlier dates only, so ever longer beginnings are
    searched, each twice as long as the one before.
    """
    seen = 1
    while days:
        early = cand.where(F.col("_ingestion_date") <= days[min(seen, len(days)) - 1])
        groups = early.groupBy("event_id").agg(
            F.min(F.when(F.col("_t").isNotNull(), F.col("_ingestion_date"))).alias("_a"),
            F.min(F.when(F.col("_t").isNull(), F.col("_ingestion_date"))).alias("_b"),
        )
        timed = F.col("_a").isNotNull() & (F.col("_b").isNull() | (F.col("_a") < F.col("_b")))
        first = groups.where(timed).agg(F.min("_a")).first()[0]
        if first is not None:
            # Ids whose stored row has a time after that run.
            until = cand.where(F.col("_ingestion_date") <= first).groupBy("event_id")
            newest = until.agg(F.max("_t").alias("_t"), F.count_if(F.col("_t").isNull()).alias("_timeless")).where("_timeless = 0")
            return days.index(first), newest.agg(F.date_format(F.max("_t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        if seen >= len(days):
            break
        seen *= 2
    return None, None


def replay_daily_bronze(staging: DataFrame, feed: Feed = PRICE, keep_raw: bool = False) -> DataFrame:
    """The bronze table after one incremental run per ingestion date, in order.

    ``keep_raw`` adds the payload and event time text that stored bronze
    tables keep for later rankings."""
    cols = feed.bronze_schema.fieldNames()
    dates = staging.select("_ingestion_date").where("_ingestion_date is not null").distinct()
    days = sorted((r[0] for r in dates.collect()), key=str.encode)  # a bounded calendar
    flat = feed.flatten(staging)
    cand = flat.where(F.col("_reject").isNull() & F.col("_ingestion_date").isNotNull()).select(
        *[c for c in cols if c != "event_occurred_timestamp"],
        "_t",
        "entity",
        F.col("event_occurred_timestamp").alias("_eot_text"),
        "_ingestion_date",
    )
    k0, m0_text = _first_mark(cand, days)
    t, day = F.col("_t"), F.col("_ingestion_date")
    if k0 is None:
        last_run = F.lit(days[-1] if days else None)
    else:
        m0, following = F.to_timestamp(F.lit(m0_text)), days[k0 + 1 : k0 + 2]
        last_run = F.when(day <= days[k0], F.lit(days[k0]))
        if following:
            # Mark of each later run: max(M0, greatest time ingested before its date).
            before = Window.orderBy("_ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
            newest = cand.groupBy("_ingestion_date").agg(F.max("_t").alias("_g"))
            marks = newest.select("_ingestion_date", F.greatest(m0, F.max("_g").over(before)).alias("_m"))
            cand = cand.join(F.broadcast(marks), "_ingestion_date")
            last_run = (
                F.when(day > following[0], F.when(t > F.col("_m"), day))
                .when(t > m0, F.lit(following[0]))
                .otherwise(last_run)
            )
    cand = cand.withColumn("_lr", last_run).where(F.col("_lr").isNotNull())

    # Non-NULL ids: newest row among those of the id's last run.
    keyed = latest_per_key(
        cand.where(F.col("event_id").isNotNull()),
        "event_id",
        [F.col("_lr").desc(), *price.bronze_order()],
    ).select(
        *[F.col("_t").alias(c) if c == "event_occurred_timestamp" else F.col(c) for c in cols],
        *([F.col("entity").alias("_entity"), F.col("_eot_text")] if keep_raw else []),
    )

    # NULL ids: one winner per run that loaded NULL-id rows.  Runs without a mark load all
    # rows seen so far, so the winner of each is the greatest of its own and earlier dates.
    nulls = cand.where(F.col("event_id").isNull()).withColumn("_r", _rank_struct(cols))
    unmarked = days if k0 is None else days[: k0 + 1]
    if not unmarked:
        return keyed
    per_date_best = nulls.where(day <= unmarked[-1]).groupBy("_ingestion_date").agg(F.max("_r").alias("_d"))
    prefix = (
        dates.where(day <= unmarked[-1])
        .join(F.broadcast(per_date_best), "_ingestion_date", "left")
        .withColumn("_best", F.max("_d").over(Window.orderBy("_ingestion_date").rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_best").isNotNull())
    )
    late = nulls.where(F.col("_lr") > unmarked[-1]).groupBy("_lr").agg(F.max("_r").alias("_best"))
    return keyed.unionByName(_unpack(prefix, "_best", cols, keep_raw)).unionByName(_unpack(late, "_best", cols, keep_raw))
