"""Reports on the price history that look across days or coins: an index of the whole
market, correlations of coins, figures that changed after they were published, and
how far reported changes agree with the prices themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.correlation import CORRELATIONS, correlate_groups
from strata.functions.numbers import epoch_to_timestamp
from strata.functions.times import parse_ingest_time
from strata.operators.latest import latest_per_key
from strata.plans import price
from strata.schemas import PRICE_BRONZE
from strata.session import materialize


def market_index(shares: DataFrame) -> DataFrame:
    """A daily index of the market's value, from the rows of the daily market share.

    Each day is compared with the one before by the coins that have a value on both,
    so coins that enter, leave or are missing don't move the index.  It starts at 100.
    """
    by_day = Window.orderBy("report_date")  # one row per day
    days = shares.select("report_date").distinct().withColumn("_before", F.lag("report_date").over(by_day))
    worth = shares.where("market_cap > 0").select("coin_name", "report_date", "market_cap")
    earlier = worth.select("coin_name", F.col("report_date").alias("_before"), F.col("market_cap").alias("_previous"))
    both = worth.join(days, "report_date").join(earlier, ["coin_name", "_before"]).groupBy("report_date")
    exact = lambda c: F.sum(c).cast("decimal(38,2)")
    sums = both.agg(F.count("*").alias("coins"), exact("_previous").alias("previous_total"), exact("market_cap").alias("total"))
    before, now = F.col("previous_total").cast("double"), F.col("total").cast("double")
    growth = F.product(F.coalesce(now / before, F.lit(1.0))).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.join(sums, "report_date", "left").select(
        "report_date",
        F.coalesce("coins", F.lit(0)).cast("long").alias("coins"),
        "previous_total",
        "total",
        (100 * (F.col("total") - F.col("previous_total")).cast("double") / before).alias("change_percent"),
        (100 * growth).alias("index_value"),
    )


def coin_correlations(quotes: DataFrame, least_days: int = 30, block: int = 1000) -> DataFrame:
    """Pearson's correlation of the daily returns of every two coins that share
    ``least_days`` days with a return, from typed events with ``exact_price``.

    Coins are dealt out to groups of about ``block``.  Each two groups are compared in
    a task of their own as matrices of days and coins, so that no row per pair and day
    is ever made.
    """
    rows = quotes.where("coin_name is not null and last_updated is not null and coin_price is not null")
    order = F.struct("last_updated", "event_occurred_timestamp", "_ingestion_timestamp", "event_id")
    closes = rows.groupBy("coin_name", F.to_date("last_updated").alias("day")).agg(F.max_by("exact_price", order).alias("close"))
    own = Window.partitionBy("coin_name").orderBy("day")  # one row per day
    since = F.when(F.lag("day").over(own) == F.date_sub("day", 1), F.lag("close").over(own))
    returns = closes.where("close > 0").select("coin_name", F.unix_date("day").alias("day"), (F.col("close") / since - 1).alias("change")).where("change is not null")
    series = returns.groupBy("coin_name").agg(F.collect_list(F.struct("day", "change")).alias("_r"))
    enough = series.where(F.size("_r") >= least_days).select("coin_name", F.col("_r.day").alias("days"), F.col("_r.change").alias("changes"))
    coins = materialize(enough, "coin-returns")
    groups = max(1, round(coins.count() / block))
    grouped = coins.withColumn("_group", F.pmod(F.xxhash64("coin_name"), F.lit(groups)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_other")
    dealt = grouped.select("*", others).select("*", F.least("_group", "_other").alias("_low"), F.greatest("_group", "_other").alias("_high"))
    return dealt.groupBy("_low", "_high").applyInArrow(correlate_groups(least_days), CORRELATIONS)


def price_restatements(staging: DataFrame) -> DataFrame:
    """Figures of the daily price statistics that differ from those first published,
    at midnight after their day.

    A staged row counts in what was published if it had arrived by then and no newer
    row of its event had.  As all publications are at midnight, only the newest row of
    each event and day of arrival matters.
    """
    columns = PRICE_BRONZE.fieldNames()
    rows = price.bronze_candidates(price.flatten_prices(staging), columns)
    arrived = rows.withColumn("_arrived", F.to_date(parse_ingest_time("_ingestion_timestamp"))).where("_arrived is not null")
    newest = latest_per_key(arrived, ["event_id", "_arrived"], price.bronze_order())
    newer = Window.partitionBy("event_id").orderBy(*price.bronze_order()).rowsBetween(Window.unboundedPreceding, -1)
    day = F.to_date(epoch_to_timestamp("last_updated"))
    known = newest.withColumn("_replaced", F.min("_arrived").over(newer)).where(price.price_values_ok())
    known = known.where((F.col("_arrived") <= day) & (F.col("_replaced").isNull() | (F.col("_replaced") > day)))

    def figures(bronze: DataFrame, value: str, missing: str) -> DataFrame:
        stats = price.daily_price_stats(price.price_events(bronze))
        long = stats.unpivot(["coin_name", "report_date"], stats.columns[2:], "statistic", value)
        return long.withColumn(missing, F.lit(None).cast("decimal(20,2)"))

    published = figures(price.finish_bronze(known, columns), "published_value", "final_value")
    final = figures(price.finish_bronze(latest_per_key(rows, "event_id", price.bronze_order()), columns), "final_value", "published_value")
    both = published.unionByName(final).groupBy("coin_name", "report_date", "statistic")
    both = both.agg(F.max("published_value").alias("published_value"), F.max("final_value").alias("final_value"))
    return both.where(~F.col("published_value").eqNullSafe(F.col("final_value")))


def check_reported_change(quotes: DataFrame, window_hours: int = 6, points: float = 1) -> DataFrame:
    """Per coin, how far its reported 24-hour change is from the change since its
    newest price of 24 to 24 plus ``window_hours`` hours before, and how often by more
    than ``points`` percentage points.  ``quotes`` are typed events with ``exact_price``.

    Each price is put where it is first 24 hours old, and again at the start of the
    following days within the window.  So a day's quotes find theirs within the day.
    """
    rows = quotes.where("coin_name is not null and last_updated is not null and exact_price > 0")
    tie = ["event_occurred_timestamp", "_ingestion_timestamp", "event_id"]
    usable = F.col("last_updated") + F.expr("interval 24 hours")
    until = F.col("last_updated") + F.make_dt_interval(hours=F.lit(24 + window_hours))
    days = F.explode(F.sequence(F.to_date("_at"), F.to_date("_until"))).alias("_day")
    prices = rows.select("coin_name", usable.alias("_at"), until.alias("_until"), *tie, "exact_price").select("coin_name", "_at", days, F.struct("_at", *tie, "_until", "exact_price").alias("_base"))
    asked = rows.where("change is not null").select("coin_name", F.col("last_updated").alias("_at"), F.to_date("last_updated").alias("_day"), F.struct("exact_price", "change").alias("_quote"))
    both = prices.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("coin_name", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_base", F.max("_base").over(so_far)).where("_quote is not null and _at <= _base._until")
    base = F.col("_base.exact_price")
    apart = F.abs(F.col("_quote.change").cast("double") - 100 * (F.col("_quote.exact_price") - base) / base)
    return found.select("coin_name", apart.alias("_apart")).groupBy("coin_name").agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("_apart") > points).alias("disagreeing"),
        F.mean("_apart").alias("mean_difference"),
        F.max("_apart").alias("max_difference"),
    )
