"""Incremental loads: marks, upserts, late rows and repeat runs."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans import position, price, refresh, store
from strata.session import run_folder
from strata.sources.tables import read_staging, table_path

from helpers import bag, staging_df, staging_row


def row(eid, hour, minute=0):
    return staging_row(eid, f"2024-01-10 {hour:02d}:{minute:02d}:00", f"2024-01-10T{hour:02d}:{minute:02d}:30")


def test_golden_incremental_bronze(spark):
    layers = refresh.Layers(spark, run_folder(spark, "golden"), refresh.PRICE)
    refresh.load_bronze(layers, staging_df(spark, [row("e1", 9), row("e2", 10)]))
    batch = staging_df(spark, [row("e1", 11), row("e3", 10), row("e4", 8), row("e5", 11), row("e5", 12)])
    refresh.load_bronze(layers, batch)
    got = {r["event_id"]: r["event_occurred_timestamp"].hour for r in layers.bronze_rows().collect()}
    assert got == {"e1": 11, "e2": 10, "e5": 12}
    before = bag(layers.bronze_rows())
    refresh.load_bronze(layers, batch)
    assert bag(layers.bronze_rows()) == before
    lost = refresh.late_rows(batch, price.price_bronze(staging_df(spark, [row("e1", 9), row("e2", 10)])))
    assert sorted(r["event_id"] for r in lost.collect()) == ["e3", "e4"]


def test_empty_target_means_no_mark(spark):
    layers = refresh.Layers(spark, run_folder(spark, "empty"), refresh.PRICE)
    batch = staging_df(spark, [row("e1", 11), row("e3", 10), row("e4", 8), row("e5", 11), row("e5", 12)])
    refresh.load_bronze(layers, batch)
    assert {r["event_id"] for r in layers.bronze_rows().collect()} == {"e1", "e3", "e4", "e5"}


def test_two_runs_equal_full_load_when_times_increase(spark):
    first = [row("a", 1), row("b", 2), row(None, 3)]
    second = [row("c", 4), row("a", 5), row(None, 6)]
    layers = refresh.Layers(spark, run_folder(spark, "two-runs"), refresh.PRICE)
    refresh.refresh_incremental(layers, staging_df(spark, first))
    refresh.refresh_incremental(layers, staging_df(spark, first + second))
    full = refresh.Layers(spark, run_folder(spark, "full"), refresh.PRICE)
    refresh.refresh_full(full, staging_df(spark, first + second))
    # A NULL id never matches an upsert, so incremental runs keep one per run.
    assert bag(layers.events.read().where(F.col("event_id").isNotNull())) == bag(
        full.events.read().where(F.col("event_id").isNotNull())
    )
    assert bag(layers.entities.read()) == bag(full.entities.read())


def test_lookback_loads_late_rows_without_regressing_newer(spark):
    layers = refresh.Layers(spark, run_folder(spark, "lookback"), refresh.PRICE)
    refresh.load_bronze(layers, staging_df(spark, [row("e1", 9), row("e2", 10)]))
    late = [row("e1", 8, 30), row("e3", 9, 30), row("e4", 5)]
    refresh.load_bronze(layers, staging_df(spark, late), lookback=dt.timedelta(hours=2))
    got = {r["event_id"]: r["event_occurred_timestamp"].strftime("%H:%M") for r in layers.bronze_rows().collect()}
    assert got == {"e1": "09:00", "e2": "10:00", "e3": "09:30"}


def test_upsert_moves_a_row_whose_date_changes(spark):
    layers = refresh.Layers(spark, run_folder(spark, "moves"), refresh.PRICE)
    refresh.load_bronze(layers, staging_df(spark, [staging_row("m", None, "2024-01-01T00:00:00"),
                                                   staging_row("k", "2024-01-01 00:00:00", "2024-01-01T00:00:01")]))
    refresh.load_bronze(layers, staging_df(spark, [staging_row("m", "2024-01-02 00:00:00", "2024-01-02T00:00:01")]))
    got = sorted((r["event_id"], str(r["event_occurred_timestamp"])) for r in layers.bronze_rows().collect())
    assert got == [("k", "2024-01-01 00:00:00"), ("m", "2024-01-02 00:00:00")]


def test_upsert_reads_and_writes_only_the_days_it_changes(spark):
    import os

    layers = refresh.Layers(spark, run_folder(spark, "touched-days"), refresh.PRICE, divide_by="day")
    days = [staging_row(f"e{d}", f"2024-01-0{d} 00:00:00", f"2024-01-0{d}T00:00:01") for d in range(1, 6)]
    refresh.load_bronze(layers, staging_df(spark, days))
    folder = layers.bronze.path.replace("file:", "")
    files = lambda: {d: set(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if "=" in d}
    before = files()
    # e2 moves from the second day, which becomes empty, to the sixth.
    refresh.load_bronze(layers, staging_df(spark, [staging_row("e2", "2024-01-06 00:00:00", "2024-01-06T00:00:01")]))
    after = files()
    changed = {d[-2:] for d in after if after[d] != before.get(d)}
    assert changed == {"02", "06"}
    assert sorted(r["event_id"] for r in layers.bronze_rows().collect()) == ["e1", "e2", "e3", "e4", "e5"]
    keys = spark.createDataFrame([("e3",)], "_k string")
    plan = layers.bronze.matching(keys)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "_event_date" in filters


def test_refresh_keeps_no_scratch_copies_and_repeats_no_rejects(spark):
    import os

    from strata.session import checkpoint_root

    layers = refresh.Layers(spark, run_folder(spark, "rejects"), refresh.PRICE)
    rows = [row("a", 1), row("b", 2), staging_row("bad", "2024-01-10 03:00:00", "2024-01-10T03:00:00", raw_entity="no json")]
    rows.append(staging_row("worse", "2024-01-10 04:00:00", "2024-01-10T04:00:00", payload={"price": "x"}))
    folder = f"{checkpoint_root(spark)}/strata".replace("file:", "")
    refresh.refresh_full(layers, staging_df(spark, rows))
    runs = set(os.listdir(folder))
    for _ in range(2):
        refresh.refresh_incremental(layers, staging_df(spark, rows))
        assert sorted(r["event_id"] for r in layers.rejects().collect()) == ["bad", "worse"]
    assert set(os.listdir(folder)) == runs


def test_full_refresh_twice_gives_same_tables(spark, odd):
    from strata.sources.tables import read_staging, table_path

    staging = read_staging(spark, table_path(odd, "position_staging"))
    layers = refresh.Layers(spark, run_folder(spark, "twice"), refresh.POSITION)
    refresh.refresh_full(layers, staging)
    first = (bag(layers.bronze_rows()), bag(layers.events.read()), bag(layers.entities.read()))
    refresh.refresh_full(layers, staging)
    assert (bag(layers.bronze_rows()), bag(layers.events.read()), bag(layers.entities.read())) == first
    refresh.refresh_incremental(layers, staging)
    assert bag(layers.entities.read()) == first[2]


def test_restart_after_stop_equals_full_load(spark, odd):
    from strata.sources.tables import read_staging, table_path

    staging = read_staging(spark, table_path(odd, "price_staging"))
    layers = refresh.Layers(spark, run_folder(spark, "restart"), refresh.PRICE)
    refresh.refresh_incremental(layers, staging, stop_after="bronze")
    refresh.refresh_incremental(layers, staging)
    first = (bag(layers.bronze_rows()), bag(layers.events.read()), bag(layers.entities.read()))
    refresh.refresh_incremental(layers, staging)
    assert (bag(layers.bronze_rows()), bag(layers.events.read()), bag(layers.entities.read())) == first
    bronze = price.price_bronze(staging)
    events = price.price_events(bronze)
    assert first == (bag(bronze), bag(events), bag(price.price_entities(events)))


def test_nightly_run_returns_the_check_summary(spark, odd):
    from strata.plans import jobs

    nightly = jobs.nightly_refresh_and_test(spark, odd)
    assert bag(nightly) == bag(jobs.run_staging_checks(spark, odd))
    assert nightly.count() == 12


def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, monkeypatch):
    root, time = run_folder(spark, "stopped-upsert"), "2024-0{}-10 09:00:00"
    table = store.LayerTable(spark, root, StructType.fromDDL("id string, t timestamp, x int"), "id", time_col="t")
    rows = lambda *r: spark.createDataFrame([(i, dt.datetime.fromisoformat(time.format(m)), x) for i, m, x in r], table.schema)
    table.upsert(rows(("a", 1, 1), ("b", 2, 1), ("c", 3, 1)))
    apply = store._apply

    def stop(spark, path, part, change):
        spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(f"{path}/{part}=2024-02-01")  # half done
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_apply", stop)
    with pytest.raises(RuntimeError):
        table.upsert(rows(("a", 2, 2), ("d", 2, 2)))
    monkeypatch.setattr(store, "_apply", apply)
    for _ in range(2):
        assert {(r.id, r.x) for r in table.read().collect()} == {("a", 2), ("b", 1), ("c", 1), ("d", 2)}


def test_a_small_load_rewrites_a_small_part_of_the_positions(spark, odd):
    staging = read_staging(spark, table_path(odd, "position_staging"))
    tables = []
    for by_key in (False, True):
        feed = dataclasses.replace(refresh.POSITION, entities_move=by_key)
        layers = refresh.Layers(spark, run_folder(spark, "positions"), feed)
        refresh.refresh_incremental(layers, staging.where("event_occurred_timestamp < '2024-03-30'"))
        before = set(layers.entities.read().inputFiles())
        refresh.refresh_incremental(layers, staging)
        tables.append((bag(layers.entities.read()), len(before & set(layers.entities.read().inputFiles())) / len(before)))
    (rows, kept), (by_key, _) = tables
    assert rows == by_key and kept >= 0.8
