"""The nightly run over lasting tables: new responses to staging, layers and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import ingest, price, refresh
from strata.plans.loads import new_loads
from strata.session import path_exists, scratch_copy


def _taken(spark: SparkSession, path: str) -> DataFrame:
    """Ids of the responses that earlier runs have taken."""
    return spark.read.schema("response_id long").parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "response_id long")


def nightly_run(spark: SparkSession, responses: DataFrame, root: str, run_date: str | dt.date) -> str:
    """Bring all tables under ``root`` up to ``run_date``; returns the path of the
    gold latest-price table.

    Takes the responses fetched by the end of that day (UTC) that no earlier run
    took, appends their envelopes to staging, loads both feeds' layers from the new
    envelopes after their marks and replaces both price reports.  Responses of a run that stopped
    before it noted them are staged again, which leaves the layers unchanged.
    """
    day = price.as_date(run_date)
    due = responses.where(F.to_date("fetched_at") <= F.lit(day)).join(_taken(spark, f"{root}/taken"), "response_id", "left_anti")
    with scratch_copy(due, "due-responses") as due:
        if not due.isEmpty():
            ingest.hourly_ingest(spark, due, root)
            due.select("response_id").write.mode("append").parquet(f"{root}/taken")
    for feed in (refresh.POSITION, refresh.PRICE):
        layers = refresh.Layers(spark, f"{root}/{feed.name}", feed)
        with new_loads(spark, f"{root}/{feed.name}_staging", f"{root}/{feed.name}/loads") as staged:
            refresh.refresh_incremental(layers, staged)
    return refresh.rebuild_price_gold(layers, day)["latest_prices"]
