"""Jobs over lasting tables, and the band and station reports, against brute force."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from strata.plans import archive, ingest, jobs, price, refresh
from strata.session import run_folder
from strata.sources import sinks
from strata.sources.tables import read_responses, read_staging
from strata.streaming import alerts

from helpers import assert_same_rows, bag, staging_df, staging_row


def test_band_style_report(spark, odd):
    rows = [{k: "None" if v is None else v for k, v in r.asDict().items()} for r in spark.read.parquet(f"{odd}/band_rows.parquet").collect()]
    number = lambda r: int(r["fans"]) if re.fullmatch("[0-9]{1,18}", r["fans"]) else -1
    current = {}
    for r in rows:
        rank = (r["file_path"], number(r), r["split"], r["style"])
        current[r["band_name"], r["formed"]] = max(rank, current.get((r["band_name"], r["formed"]), rank))
    styles = defaultdict(lambda: [0, 0, 0])
    for _, fans, split, style in current.values():
        for name in {s.strip(" ") for s in style.split(",")} - {"", "None"}:
            styles[name] = [a + b for a, b in zip(styles[name], (1, split == "-", max(fans, 0)))]
    assert bag(jobs.band_style_report(spark, odd)) == Counter((k, *v) for k, v in styles.items())


def test_station_passes(spark, odd):
    found = {}
    for r in jobs.position_events(spark, odd).collect():
        if r.timestamp and r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90:
            a, b = (math.radians(x) for x in (r.latitude, r.longitude))
            c = math.radians(51.5)
            half = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin(b / 2) ** 2
            km = 2 * 6371 * math.asin(min(1, math.sqrt(half)))
            if km <= 2000:
                found[r.timestamp] = min(km, found.get(r.timestamp, km))
    expected = []
    for t in sorted(found):
        if expected and t - expected[-1][1] <= dt.timedelta(minutes=20):
            start, _, n, km = expected.pop()
            expected.append((start, t, n + 1, min(km, found[t])))
        else:
            expected.append((t, t, 1, found[t]))
    assert expected
    assert_same_rows(jobs.station_passes(spark, odd).collect(), expected)


def test_passes_cross_midnight(spark):
    from strata.plans.passes import station_passes

    times = ["2024-01-01 23:50:00", "2024-01-02 00:10:00", "2024-01-02 00:30:00", "2024-01-02 00:50:01"]
    events = spark.createDataFrame([(t, 51.5, 180.0 if i == 9 else 0.0) for i, t in enumerate(times)], "t string, latitude double, longitude double")
    rows = station_passes(events.selectExpr("to_timestamp(t) as timestamp", "latitude", "longitude")).orderBy("pass_start").collect()
    assert [(str(r.pass_start), str(r.pass_end), r.readings) for r in rows] == [(times[0], times[2], 3), (times[3], times[3], 1)]


def test_backfill_of_days(spark, odd):
    stored, full = jobs.catch_up_incremental_runs(spark, odd).collect(), jobs.price_bronze(spark, odd).collect()
    within = lambda r: r.event_id and r.event_occurred_timestamp and dt.date(2024, 2, 1) <= r.event_occurred_timestamp.date() <= dt.date(2024, 3, 31)
    touched = {r.event_id for r in [*stored, *full] if within(r)}
    expected = [r for r in stored if r.event_id not in touched] + [r for r in full if r.event_id in touched]
    target = run_folder(spark, "backfill-test")
    got = jobs.backfill_price_days(spark, odd, first="2024-02-01", target=target)
    assert Counter(map(tuple, expected)) != Counter(map(tuple, stored))
    assert bag(got) == Counter(map(tuple, expected))
    events = price.price_events(got)
    layers = jobs._price_layers(spark, "", target)
    assert bag(layers.events.read()) == bag(events)
    assert bag(layers.entities.read()) == bag(price.price_entities(events))


def test_backfill_ranks_no_rows_from_before_its_days(spark, monkeypatch):
    # Made-up events; the newest row of "b" has left staging, an older one is still there.
    old, a, b = (staging_row(i, f"2024-0{m}-05 00:00:00", f"2024-0{m}-05T00:00:01") for i, m in (("old", 1), ("a", 3), ("b", 3)))
    b_before = staging_row("b", "2024-02-05 00:00:00", "2024-02-05T00:00:01")
    layers = jobs._price_layers(spark, "backfill-cut")
    refresh.refresh_full(layers, staging_df(spark, [old, a, b, b_before]))
    ranked, copy = [], refresh.scratch_copy

    def noted(df, name="scratch"):
        if name == "backfill":
            ranked.extend(r.event_id for r in df.collect())
        return copy(df, name)

    monkeypatch.setattr(refresh, "scratch_copy", noted)
    refresh.backfill_days(layers, staging_df(spark, [old, a, b_before]), "2024-03-01", "2024-03-31")
    assert ranked == ["a"]
    times = {r.event_id: r.event_occurred_timestamp.month for r in layers.bronze.read().collect()}
    assert times == {"old": 1, "a": 3, "b": 2}


def test_archive_moves_each_row_once(spark, monkeypatch):
    # Made-up rows of five days, appended in two loads.
    rows = [staging_row(f"e{i % 9}", None, f"2024-01-0{1 + i % 5}T00:00:00", entity_id='"q"\\ ü') for i in range(40)]
    root = run_folder(spark, "archive-test")
    for part in (rows[:25], rows[25:]):
        sinks.append_staging(staging_df(spark, part), f"{root}/staging")
    places = lambda: (bag(archive.read_archive(spark, f"{root}/archive")), bag(read_staging(spark, f"{root}/staging")))
    split = lambda day: (Counter(r for r in rows if r[4] < day), Counter(r for r in rows if r[4] >= day))

    def stop(*_):
        raise RuntimeError("stopped before rows leave staging")

    with monkeypatch.context() as patched:
        patched.setattr(archive, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            archive.archive_before(spark, f"{root}/staging", f"{root}/archive", "2024-01-03")
    assert places() == (split("2024-01-03")[0], Counter(rows))
    for day in ("2024-01-03", "2024-01-03", "2024-01-05"):
        archive.archive_before(spark, f"{root}/staging", f"{root}/archive", day)
        assert places() == split(day)
    sinks.append_staging(staging_df(spark, rows[:1]), f"{root}/staging")  # an old day's row comes late
    archive.archive_before(spark, f"{root}/staging", f"{root}/archive", "2024-01-05")
    assert places() == (split("2024-01-05")[0] + Counter(rows[:1]), split("2024-01-05")[1])


def test_nightly_runs(spark, odd):
    nights = ["2023-06-30", "2024-02-28", "2024-02-28", "2024-04-01"]
    target = run_folder(spark, "nightly-test")
    got = jobs.nightly_runs_on_stored_tables(spark, odd, nights=nights, target=target)
    responses = read_responses(spark, f"{odd}/api_responses.parquet")
    expected = Counter()
    for night in sorted(set(nights)):
        staged = ingest.map_feed(responses.where(f"to_date(fetched_at) <= date '{night}'"), "prices")
        report = price.latest_prices(price.price_entities(price.price_events(price.price_bronze(staged))))
        expected.update((dt.date.fromisoformat(night), *r) for r in report.collect())
    assert bag(got) == expected
    assert read_staging(spark, f"{target}/price_staging").count() == ingest.map_feed(responses, "prices").count()


def test_jobs_write_to_lasting_tables(spark, odd):
    target = run_folder(spark, "lasting")
    once = jobs.ingest_people(spark, odd, target=target).count()
    assert jobs.ingest_people(spark, odd, target=target).count() == 2 * once
    first = bag(jobs.latest_prices(spark, odd, target=f"{target}/latest"))
    assert bag(jobs.latest_prices(spark, odd, target=f"{target}/latest")) == first


@pytest.mark.parametrize("batches", [1, 3])
def test_price_alerts(spark, odd, batches):
    staging = read_staging(spark, f"{odd}/price_staging.parquet").where("_ingestion_date >= '2024-02-01'").cache()
    arrivals = defaultdict(dict)
    cols = price.PRICE_BRONZE.fieldNames()
    flat = price.finish_bronze(price.bronze_candidates(price.flatten_prices(staging), cols), cols)
    typed = price.price_events(flat.withColumn("_source_name", flat["_ingestion_timestamp"]))
    for r in typed.where("event_occurred_timestamp is not null and coin_price > 0").collect():
        rank = (r.event_occurred_timestamp, r.event_id is not None, r.event_id or "", r.coin_price)
        own = arrivals[r.entity_id]
        own[r._source_name] = max(rank, own.get(r._source_name, rank))
    expected = Counter()
    for entity, own in arrivals.items():
        current = None
        for _, (t, known, event, value) in sorted(own.items()):
            if current is None or t > current[0]:
                if current and abs(100 * (value - current[1])) >= 10 * current[1]:
                    expected[entity, t, event if known else None, current[1], value] += 1
                current = (t, value)
    root = run_folder(spark, "alerts-test")
    days = sorted(r[0] for r in staging.select("_ingestion_date").distinct().collect())
    bounds = [days[i * len(days) // batches] for i in range(batches)] + ["9"]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        for _ in range(2 if i else 1):  # later batches come twice
            alerts.alert_batch(spark, staging.where(f"_ingestion_date >= '{low}' and _ingestion_date < '{high}'"), i, root, 10)
    assert expected
    assert bag(alerts.alerts_table(spark, root).drop("change_percent")) == expected


def test_price_alerts_when_an_arrival_is_split(spark):
    """Quotes made up for the test: the second arrival comes in three micro-batches, one without rows."""

    def quote(event_id, minute, price, load):
        payload = {"coin_name": "alpha", "price": price, "market_cap": "1", "volume": "1", "change": "0", "last_updated": "1704844800"}
        return staging_row(event_id, f"2024-01-10 00:{minute:02}:00", f"2024-01-10T0{load}:00:00", payload)

    first, half, rest, last = quote("a", 1, "100", 1), quote("b", 2, "150", 2), quote("c", 3, "200", 2), quote("d", 4, "190", 3)
    root = run_folder(spark, "split-arrival")
    seen = []
    for i, rows in enumerate([[first], [half], [], [rest], [last]]):
        for _ in range(2):  # each batch comes twice
            alerts.alert_batch(spark, staging_df(spark, rows), i, root, 10)
        seen.append([(r.event_id, int(r.previous_price), r.change_percent) for r in alerts.alerts_table(spark, root).collect()])
    assert seen == [[], [("b", 100, 50.0)], [("b", 100, 50.0)], [("c", 100, 100.0)], [("c", 100, 100.0)]]
