"""Quote request batching, approximate reports and ingest jobs over the landed tables."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.requests import quote_requests
from strata.plans import jobs
from strata.plans.reports import daily_price_quantiles
from strata.sources.tables import read_coins, table_path


def test_requests_cover_every_enabled_name_once(spark, odd):
    coins = read_coins(spark, table_path(odd, "coins"))
    reqs = quote_requests(coins, max_ids=7).collect()
    names = Counter(r[0] for r in coins.where(F.col("enabled") & F.col("coin_name").isNotNull()).collect())
    listed = Counter(n for r in reqs for n in r["ids"].split(","))
    assert listed == names
    for r in reqs:
        ids = r["ids"].split(",")
        assert 1 <= len(ids) <= 7 and r["n_ids"] == len(ids)
        assert ids == sorted(ids)
        assert r["query"].startswith("vs_currencies=gbp&ids=" + r["ids"] + "&")
    again = sorted(r["ids"] for r in quote_requests(coins, max_ids=7).collect())
    assert again == sorted(r["ids"] for r in reqs)


def test_no_enabled_coin_gives_no_requests(spark):
    coins = spark.createDataFrame([("a", False), (None, True)], "coin_name string, enabled boolean")
    assert quote_requests(coins).count() == 0


def test_quantiles_are_the_prices_at_their_ranks(spark, sf001):
    found = jobs.approx_daily_price_quantiles(spark, sf001).collect()
    prices = defaultdict(list)
    for r in jobs.price_events(spark, sf001).where("coin_price is not null and last_updated is not null").collect():
        prices[r.coin_name, r.last_updated.date()].append(r.coin_price)
    assert len(found) == len(prices)
    for r in found:
        values = sorted(prices[r.coin_name, r.report_date])
        assert r.n_prices == len(values)
        assert (r.p50, r.p90) == tuple(values[math.ceil(len(values) * tenths / 10) - 1] for tenths in (5, 9))


def test_quantiles_keep_every_digit_of_large_prices(spark):
    """Prices made up for the test; all but the smallest are one and the same double."""
    prices = [Decimal(f"123456789012345678.{cents}") for cents in (91, 92, 92, 93)] + [Decimal(1)]
    rows = [(None, dt.datetime(2024, 1, 1, 12), p) for p in prices]
    events = spark.createDataFrame(rows, "coin_name string, last_updated timestamp, coin_price decimal(20,2)")
    assert daily_price_quantiles(events).collect() == [(None, dt.date(2024, 1, 1), 5, prices[1], prices[3])]


def test_approx_distinct_exact_below_hundred(spark, sf001):
    out = jobs.approx_distinct_entities_per_day(spark, sf001)
    from strata.functions.times import parse_event_time
    from strata.sources.tables import read_staging

    exact = {}
    for name in ["price_staging", "position_staging"]:
        st = read_staging(spark, table_path(sf001, name))
        for r in st.select(F.to_date(parse_event_time("event_occurred_timestamp")).alias("d"), "entity_id").where(
            "d is not null"
        ).groupBy("d").agg(F.count_distinct("entity_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect():
            exact[(name, r["d"])] = (r["n"], r["rows"])
    got = {(r["table_name"], r["day"]): (r["approx_entities"], r["n_rows"]) for r in out.collect()}
    assert got.keys() == exact.keys()
    for k, (n, rows) in exact.items():
        approx, got_rows = got[k]
        assert got_rows == rows
        assert approx == n if n < 100 else abs(approx - n) <= 0.05 * n


def test_hourly_ingest_is_position_then_prices(spark, odd):
    out = jobs.hourly_ingest(spark, odd)
    pos = jobs.ingest_position(spark, odd)
    prices = jobs.ingest_prices(spark, odd)
    counts = {r[0]: r[1] for r in out.groupBy("staging_table").count().collect()}
    assert counts == {"position_staging": pos.count(), "price_staging": prices.count()}
    assert out.where("staging_table = 'price_staging'").drop("staging_table").exceptAll(prices).isEmpty()


def test_quarantine_reasons(spark, odd):
    out = jobs.quarantine_bad_rows(spark, odd)
    reasons = {r["reason"] for r in out.collect()}
    assert reasons <= {"bad_json", "bad_time", "bad_value"}
    assert out.where("reason = 'bad_json'").count() == 5


def test_exchange_directory_changes_equal_brute_force(spark, odd):
    import json
    import re

    rows = spark.read.parquet(table_path(odd, "api_responses")).collect()
    lists = []
    for r in rows:
        if r["source_name"] != "exchange_directory" or r["status"] != 200 or r["body"] is None:
            continue
        if not re.match(r"^\s*\[", r["body"]):
            continue
        try:
            items = json.loads(r["body"])
        except ValueError:
            continue
        lists.append((r["fetched_at"], r["response_id"], {i.get("id"): i.get("name") for i in items if isinstance(i, dict)}))
    lists.sort(key=lambda x: (x[0], x[1]))
    expected = Counter()
    for (pt, _, prev), (t, _, cur) in zip(lists, lists[1:]):
        for i in cur.keys() - prev.keys():
            expected[(t, pt, i, "added")] += 1
        for i in prev.keys() - cur.keys():
            expected[(t, pt, i, "removed")] += 1
    got = Counter(
        (r["fetched_at"], r["previous_fetched_at"], r["exchange_id"], r["change"])
        for r in jobs.exchange_directory_changes(spark, odd).collect()
    )
    assert got == expected
    assert sum(expected.values()) > 0


def test_people_latest_equal_brute_force(spark, odd):
    rows = jobs.ingest_people(spark, odd).collect()
    best = {}
    for r in rows:
        key = (r["event_occurred_timestamp"] is None, r["event_occurred_timestamp"] or "", r["_ingestion_timestamp"], r["event_id"] or "")
        if r["entity_id"] not in best or key > best[r["entity_id"]][0]:
            best[r["entity_id"]] = (key, r["event_id"])
    got = {r["entity_id"]: r["event_id"] for r in jobs.people_latest(spark, odd).collect()}
    assert got == {k: v[1] for k, v in best.items()}
