"""Micro-batches of the streaming jobs, fed one by one as a stream would."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans.refresh import PRICE, Layers
from strata.session import run_folder, scratch_copy
from strata.streaming import stats, tables
from strata.streaming.common import spread

from helpers import staging_df, staging_row


def quote(event_id, day, price, ingested=None, last_updated=...):
    """A made-up quote of a day in January 2024."""
    noon = int(dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc).timestamp())
    payload = {"coin_name": "alpha", "price": price, "market_cap": "1", "volume": "1", "change": "1",
               "last_updated": str(noon) if last_updated is ... else last_updated}
    clock = f"2024-01-{ingested or day:02d}"
    return staging_row(event_id, f"{clock} 13:00:00", f"{clock}T13:00:01", payload=payload)


def test_daily_statistics_follow_corrections_and_repeats(spark):
    state = stats.DailyStats(spark, run_folder(spark, "stats"), dt.timedelta(days=10))
    batches = [
        [quote("a", 1, "10.00"), quote("b", 1, "30.00"), quote("c", 2, "7.00"), quote("d", 3, "5.00")],
        [quote("e", 20, "1.00")],
        # Copies that replace a price, fail to type, and have no quote time; then a quote that is too late.
        [quote("a", 1, "20.00", 21), quote("c", 2, "x", 21), quote("d", 3, "5.00", 21, None), quote("f", 4, "9.00", 21)],
    ]
    stored = lambda: {r["report_date"].day: r["average_coin_price"] for r in state.read().collect()}
    for number, rows in enumerate(batches):
        stats.stats_batch(state, staging_df(spark, rows), number)
        if number == 1:
            assert stored() == {1: Decimal("20.00"), 2: Decimal("7.00"), 3: Decimal("5.00")}
    # The newer copy of "a" quotes a day more than ten days back, so it is too late as well.
    assert stored() == {1: Decimal("30.00")}
    stats.stats_batch(state, staging_df(spark, batches[2]), 2)
    assert stored() == {1: Decimal("30.00")}
    closed = {r["report_date"].day: r["average_coin_price"] for r in stats.close_days(state).collect()}
    assert closed == {1: Decimal("30.00"), 20: Decimal("1.00")}


def test_new_events_leave_stored_files_alone(spark):
    layers = Layers(spark, run_folder(spark, "stream"), PRICE)
    files = lambda table: {r[0] for r in table._stored().select("_metadata.file_path").distinct().collect()}
    tables.upsert_events_batch(layers, staging_df(spark, [quote("a", 1, "1.00"), quote("b", 2, "2.00"), quote("b", 2, "3.00", 3)]))
    before = files(layers.bronze), files(layers.events)
    added = staging_df(spark, [quote("c", 4, "4.00"), quote("d", 5, "x")])
    for repeat in (False, True):  # as after a stop
        tables.upsert_events_batch(layers, added)
        if not repeat:
            assert before[0] < files(layers.bronze) and before[1] < files(layers.events)
        prices = sorted((r["event_id"], r["coin_price"]) for r in layers.events.read().collect())
        assert prices == [("a", Decimal("1.00")), ("b", Decimal("3.00")), ("c", Decimal("4.00"))]
        assert layers.bronze.read().count() == 4


def test_micro_batches_are_dealt_to_all_cores(spark):
    one_file = staging_df(spark, [quote(f"e{i}", 1 + i % 28, "1.00") for i in range(400)]).coalesce(1)
    sizes = spread(one_file).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * 400 / len(sizes)


def test_entities_are_recomputed_only_without_a_newer_event(spark, monkeypatch):
    layers = Layers(spark, run_folder(spark, "stream"), PRICE)
    tables.upsert_entities_batch(layers, staging_df(spark, [quote("a", 1, "1.00"), quote("b", 5, "2.00")]))
    history = []
    read = layers.events.read
    monkeypatch.setattr(layers.events, "read", lambda: history.append(1) or read())
    stored = lambda: [(r["event_id"], r["coin_price"]) for r in layers.entities.read().collect()]
    # A later copy of the current event takes its place.
    tables.upsert_entities_batch(layers, staging_df(spark, [quote("b", 5, "3.00", 6)]))
    assert stored() == [("b", Decimal("3.00"))] and not history
    # A copy that fails typing removes the current event, so an older one becomes current.
    tables.upsert_entities_batch(layers, staging_df(spark, [quote("b", 5, "x", 7)]))
    assert stored() == [("a", Decimal("1.00"))] and history


def test_keys_of_large_batches_are_not_broadcast(spark):
    layers = Layers(spark, run_folder(spark, "stream"), PRICE)
    ids = spark.range(40_000).selectExpr("concat('SIMPLE_PRICE_20240101000000_', id) as _k")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    with scratch_copy(ids, "keys") as keys:
        joined = lambda: layers.entities.read().join(keys, F.col("entity_id") == F.col("_k"), "left_semi")
        plan = lambda: joined()._jdf.queryExecution().executedPlan().toString()
        try:
            spark.conf.set(limit, "100k")  # The keys take 2 MB, their files a third of the limit.
            assert "BroadcastHashJoin" not in plan()
            spark.conf.set(limit, "10m")
            assert "BroadcastHashJoin" in plan()
        finally:
            spark.conf.set(limit, before)
