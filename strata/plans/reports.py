"""Report metrics over the typed price history: daily close, weekly performance,
year-on-year change, top movers and volatility, quantiles, approximate counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import parse_event_time
from strata.functions.payload import payload_map
from strata.operators.latest import latest_per_key
from strata.plans.price import as_of_date_minus, day_start, entity_order


def daily_close(events: DataFrame) -> DataFrame:
    """Closing price per coin and quote date: the price with the greatest
    ``last_updated``; ties to the later poll time (NULL losing), then later
    ingestion, then greater event id."""
    rows = events.where(F.col("last_updated").isNotNull() & F.col("coin_price").isNotNull())
    order = F.struct(
        F.col("last_updated"),
        F.col("event_occurred_timestamp"),
        F.col("_ingestion_timestamp"),
        F.col("event_id"),
    )
    return rows.groupBy("coin_name", F.to_date("last_updated").alias("report_date")).agg(
        F.max_by("coin_price", order).alias("close")
    )


def daily_market_share(events: DataFrame) -> DataFrame:
    """Each coin's last market value of a quote date, its percentage of the sum
    over the coins quoted that day, and its rank (ties by coin name).

    Quotes are reduced to one row per coin and day before the ranking, so a
    day's window holds as many rows as there are coins.
    """
    rows = events.where("coin_name is not null and last_updated is not null and market_cap is not null")
    order = F.struct("last_updated", "event_occurred_timestamp", "_ingestion_timestamp", "event_id")
    last = rows.groupBy("coin_name", F.to_date("last_updated").alias("report_date")).agg(
        F.max_by("market_cap", order).alias("market_cap")
    )
    day = Window.partitionBy("report_date")
    total = F.sum("market_cap").over(day).cast("decimal(38,2)")
    share = F.when(total != 0, 100 * F.col("market_cap").cast("double") / total.cast("double"))
    rank = F.row_number().over(day.orderBy(F.col("market_cap").desc(), "coin_name"))
    return last.select("*", total.alias("total_market_cap"), share.alias("share_percent"), rank.alias("market_rank"))


def weekly_performance(events: DataFrame, as_of: str | dt.date = "2024-03-31") -> DataFrame:
    """Percent change per coin from the first to the last quote of the trailing week."""
    since = as_of_date_minus(as_of, 7)
    rows = events.where(
        F.col("coin_name").isNotNull()
        & F.col("coin_price").isNotNull()
        & F.col("last_updated").isNotNull()
        & (F.col("last_updated") >= day_start(since))
    )
    t = F.col("event_occurred_timestamp")
    first_key = F.struct(
        F.col("last_updated"), t.isNull(), t, F.col("_ingestion_timestamp"), F.col("event_id")
    )
    last_key = F.struct(F.col("last_updated"), t, F.col("_ingestion_timestamp"), F.col("event_id"))
    agg = rows.groupBy("coin_name").agg(
        F.min_by("coin_price", first_key).alias("first_price"),
        F.max_by("coin_price", last_key).alias("last_price"),
    )
    first = F.col("first_price").cast("double")
    pct = F.when(F.col("first_price") != 0, (F.col("last_price") - F.col("first_price")).cast("double") / first * 100.0)
    return agg.select("coin_name", "first_price", "last_price", pct.alias("pct_change"))


def year_on_year(closes: DataFrame) -> DataFrame:
    """Each daily close against the close on the same date a year earlier
    (month-end clamped), as a percent change."""
    cur = closes.where(F.col("coin_name").isNotNull())
    prior = cur.select(
        F.col("coin_name").alias("_pc"),
        F.col("report_date").alias("_pd"),
        F.col("close").alias("prior_close"),
    )
    joined = cur.withColumn("prior_date", F.add_months("report_date", -12)).join(
        prior,
        (F.col("coin_name") == F.col("_pc")) & (F.col("prior_date") == F.col("_pd")),
        "left",
    )
    pc = F.col("prior_close")
    yoy = F.when(pc.isNotNull() & (pc != 0), (F.col("close") - pc).cast("double") / pc.cast("double") * 100.0)
    return joined.select("coin_name", "report_date", "close", "prior_close", yoy.alias("yoy_pct"))


def top_k(df: DataFrame, value: str, k: int) -> DataFrame:
    """The k rows greatest by ``value``, ties by ``coin_name``, ranked 1..k."""
    order = [F.col(value).desc(), F.col("coin_name").asc()]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # at most k rows reach this window
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "coin_name", value)


def most_improved(perf: DataFrame, k: int = 10) -> DataFrame:
    """The k coins with the greatest weekly percent change."""
    rows = perf.where(F.col("pct_change").isNotNull() & F.col("coin_name").isNotNull())
    return top_k(rows.select("coin_name", "pct_change"), "pct_change", k)


def volatility(closes: DataFrame, as_of: str | dt.date = "2024-03-31") -> DataFrame:
    """Sample standard deviation of close-to-close returns per coin over the
    trailing week; coins with fewer than two returns are left out."""
    since = as_of_date_minus(as_of, 7)
    rows = closes.where(F.col("coin_name").isNotNull() & (F.col("report_date") >= F.lit(since)))
    w = Window.partitionBy("coin_name").orderBy("report_date")
    prev = F.lag("close").over(w)
    ret = rows.select(
        "coin_name",
        F.when(prev != 0, F.col("close").cast("double") / prev.cast("double") - 1.0).alias("ret"),
    )
    return (
        ret.groupBy("coin_name")
        .agg(F.stddev_samp("ret").alias("volatility"), F.count("ret").alias("_n"))
        .where(F.col("_n") >= 2)
        .select("coin_name", "volatility")
    )


def most_volatile(closes: DataFrame, as_of: str | dt.date = "2024-03-31", k: int = 10) -> DataFrame:
    return top_k(volatility(closes, as_of), "volatility", k)


def daily_price_quantiles(events: DataFrame) -> DataFrame:
    """Median and 90th percentile of price per coin and quote date, each one of
    the prices: the first that at least that share of the day's prices reach.

    Equal prices are counted before they are ranked, so a coin quoted again and
    again costs one row per distinct price of the day.  Prices stay decimals, as
    sketches of doubles would change those above 2^53 cents.
    """
    rows = events.where(F.col("coin_price").isNotNull() & F.col("last_updated").isNotNull())
    counts = rows.groupBy("coin_name", F.to_date("last_updated").alias("report_date"), "coin_price").agg(F.count("*").alias("n"))
    day = Window.partitionBy("coin_name", "report_date")
    ranked = counts.withColumn("upto", F.sum("n").over(day.orderBy("coin_price"))).withColumn("total", F.sum("n").over(day))

    def reached(tenths: int) -> Column:
        return F.min(F.when(F.col("upto") * 10 >= F.col("total") * tenths, F.col("coin_price")))

    return ranked.groupBy("coin_name", "report_date").agg(
        F.max("upto").alias("n_prices"), reached(5).alias("p50"), reached(9).alias("p90")
    )


def approx_distinct_entities_per_day(staging: DataFrame, table_name: str) -> DataFrame:
    """Approximate distinct entity ids per day of parsed event time.

    A theta sketch of 2^14 entries counts smaller days exactly and larger ones
    to about 1%, in one pass.
    """
    day = F.to_date(parse_event_time("event_occurred_timestamp")).alias("day")
    return (
        staging.select(day, "entity_id")
        .where("day is not null")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.theta_sketch_agg("entity_id", 14).alias("_sketch"))
        .select(
            F.lit(table_name).alias("table_name"),
            "day",
            "n_rows",
            F.theta_sketch_estimate("_sketch").cast("long").alias("approx_entities"),
        )
    )


def control_table_coverage(coins: DataFrame, staging: DataFrame) -> DataFrame:
    """Control table against staged quotes: coins requested but never quoted and
    quoted coins no longer requested.  Names are compared exactly."""
    p = payload_map("entity")
    quoted = (
        staging.select(p["coin_name"].alias("coin_name"), parse_event_time("event_occurred_timestamp").alias("t"))
        .where(F.col("coin_name").isNotNull())
        .groupBy("coin_name")
        .agg(F.count(F.lit(1)).alias("quoted_rows"), F.max("t").alias("last_quoted"))
    )
    control = (
        coins.where(F.col("coin_name").isNotNull())
        .groupBy("coin_name")
        .agg(F.bool_or(F.coalesce(F.col("enabled"), F.lit(False))).alias("in_control"))
    )
    return control.join(quoted, "coin_name", "full_outer").select(
        "coin_name",
        F.coalesce("in_control", F.lit(False)).alias("in_control"),
        F.coalesce("quoted_rows", F.lit(0)).cast("long").alias("quoted_rows"),
        "last_quoted",
    )


def people_latest(people_staging: DataFrame) -> DataFrame:
    """Latest roster entry per person entity from crew envelopes: the newest by
    event time (a NULL time counting as latest), then later ingestion, then
    greater event id; payload values as text."""
    p = payload_map("entity")
    rows = people_staging.select(
        "event_id",
        "entity_id",
        parse_event_time("event_occurred_timestamp").alias("event_occurred_timestamp"),
        p["name"].alias("name"),
        p["craft"].alias("craft"),
        p["number"].alias("number"),
        p["message"].alias("message"),
        "_ingestion_timestamp",
        "_source_name",
        "_source_path",
    )
    return latest_per_key(rows, "entity_id", entity_order())
