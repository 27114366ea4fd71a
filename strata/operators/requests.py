"""Quote requests built from the coin control table (key table in, request table out)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUOTE_ENDPOINT = "https://api.quotes.example/v3/simple/price"
QUOTE_QUERY_PREFIX = "vs_currencies=gbp&ids="
QUOTE_QUERY_SUFFIX = (
    "&include_market_cap=true&include_24hr_vol=true"
    "&include_24hr_change=true&include_last_updated_at=true"
)


def quote_requests(
    coins: DataFrame,
    max_ids: int = 100,
    endpoint: str = QUOTE_ENDPOINT,
    query_prefix: str = QUOTE_QUERY_PREFIX,
    query_suffix: str = QUOTE_QUERY_SUFFIX,
    n_coins: int | None = None,
) -> DataFrame:
    """One request row per batch of at most ``max_ids`` enabled coin names.

    Names are used exactly as stored; one stored twice is listed twice.  Names
    are spread over hash buckets of about ``max_ids * 0.8`` expected names,
    then each bucket is split into runs of at most ``max_ids`` in code-point
    order, so every batch is formed in parallel and the same input always
    gives the same batches.  ``n_coins`` (the number of enabled names) sizes
    the buckets; it is counted when not given.
    """
    names = coins.where(F.col("enabled") & F.col("coin_name").isNotNull()).select("coin_name")
    if n_coins is None:
        n_coins = names.count()
    buckets = max(1, math.ceil(n_coins / max(1, int(max_ids * 0.8))))
    bucketed = names.withColumn("_b", F.pmod(F.xxhash64("coin_name"), F.lit(buckets)))
    w = Window.partitionBy("_b").orderBy("coin_name")
    batched = bucketed.withColumn(
        "_batch", F.floor((F.row_number().over(w) - 1) / F.lit(max_ids))
    )
    grouped = batched.groupBy("_b", "_batch").agg(
        F.array_sort(F.collect_list("coin_name")).alias("_ids")
    )
    ids = F.array_join("_ids", ",")
    return grouped.select(
        F.lit(endpoint).alias("endpoint"),
        F.concat(F.lit(query_prefix), ids, F.lit(query_suffix)).alias("query"),
        ids.alias("ids"),
        F.size("_ids").cast("int").alias("n_ids"),
    )
