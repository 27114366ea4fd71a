"""Market and crew reports and the removal of copies, against SQL and brute force."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import duplicates, jobs, market_sql, markets, price_sql
from strata.session import run_folder
from strata.sources import sinks
from strata.sources.tables import read_staging

from helpers import assert_same_rows, bag, duckdb_rows, staging_df, staging_row

REPORTS = {
    "index": (jobs.market_index, market_sql.MARKET_INDEX_SQL),
    "correlations": (jobs.coin_correlations, market_sql.COIN_CORRELATIONS_SQL),
    "reported change": (jobs.check_reported_change, market_sql.CHECK_REPORTED_CHANGE_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, name, which):
    job, sql = REPORTS[name]
    rows = job(spark, os.path.join(data_dir, which)).collect()
    assert rows
    assert_same_rows(rows, duckdb_rows(os.path.join(data_dir, which), sql), rel=1e-7)


def test_correlations_across_groups_of_coins(spark):
    # Made-up prices: each coin misses some days, one never moves and one moves on a single day.
    rng, start, rows = np.random.default_rng(1), dt.datetime(2024, 1, 1), []
    for c in range(12):
        prices = np.exp(np.cumsum(rng.normal(0, 0.05, 60)))
        if c == 4:
            prices[:] = 2.0
        if c == 5:
            prices = np.where(np.arange(60) < 50, 1.0, 1000.0)
        rows += [(f"coin{c}", start + dt.timedelta(days=d), float(p)) for d, p in enumerate(prices) if (d + c) % 17]
    quotes = spark.createDataFrame(rows, "coin_name string, last_updated timestamp, exact_price double")
    same = {c: F.lit(None).cast("string") for c in ("event_occurred_timestamp", "_ingestion_timestamp", "event_id")}
    found = markets.coin_correlations(quotes.withColumns(same | {"coin_price": F.col("exact_price")}), 45, block=3)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()  # no row per pair and day
    got = {(r.coin_a, r.coin_b): (r.days, r.correlation) for r in found.collect()}

    price = {(coin, at): p for coin, at, p in rows}
    day = dt.timedelta(days=1)
    change = {(coin, at): p / price[coin, at - day] - 1 for (coin, at), p in price.items() if (coin, at - day) in price}
    names, want = sorted({coin for coin, _ in change}), {}
    for a, b in combinations(names, 2):
        both = np.array([(change[a, at], change[b, at]) for coin, at in change if coin == a and (b, at) in change])
        if len(both) >= 45:
            want[a, b] = (len(both), np.corrcoef(both.T)[0, 1] if np.ptp(both, axis=0).all() else None)
    assert want and got.keys() == want.keys()
    assert all(got[k][0] == n and got[k][1] == (c if c is None else pytest.approx(c, rel=1e-9, abs=1e-12)) for k, (n, c) in want.items())


def test_restatements_of_single_days(spark, odd):
    got = defaultdict(dict)
    for r in jobs.price_restatements(spark, odd).collect():
        got[r.report_date][r.coin_name, r.statistic] = (r.published_value, r.final_value)
    assert got
    names = jobs.daily_price_stats_all_dates(spark, odd).columns[2:]
    final = defaultdict(dict)
    for coin, day, *values in duckdb_rows(odd, price_sql.DAILY_PRICE_STATS_ALL_DATES_SQL):
        final[day].update({(coin, n): v for n, v in zip(names, values)})
    restated = sorted(got)
    for day in [restated[0], restated[len(restated) // 2], restated[-1], dt.date(2023, 9, 14), dt.date(2024, 2, 29)]:
        published = {(coin, n): v for coin, _, *values in duckdb_rows(odd, market_sql.price_report_published_sql(str(day))) for n, v in zip(names, values)}
        both = {k: (published.get(k), final[day].get(k)) for k in {*published, *final[day]}}
        assert got[day] == {k: v for k, v in both.items() if v[0] != v[1]}


def test_crew_stays(spark):
    # Made-up rosters: a gap, a change of craft, a repeated fetch, an empty list and failures.
    person = lambda name, craft: f'{{"name": "{name}", "craft": "{craft}"}}'
    body = lambda *people: f'{{"number": 1, "message": "success", "people": [{", ".join(people)}]}}'
    landed = [
        (1, 200, body(person("Ada B", "X"), person("Bo", "X"))),
        (2, 200, body(person("AdaB", "X"), person("AdaB", "X"))),
        (2, 200, body(person("Bo", "Y"))),
        (3, 429, body(person("Cy", "X"))),
        (4, 200, '{"message": "no people"}'),
        (5, 200, body()),
        (6, 200, body(person("Ada B", "X"))),
    ]
    rows = [(i, "crew_roster", "/crew", "", status, text, dt.datetime(2024, 1, hour)) for i, (hour, status, text) in enumerate(landed)]
    folder = run_folder(spark, "crew")
    schema = "response_id long, source_name string, endpoint string, query string, status int, body string, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/api_responses.parquet")
    day = lambda n: dt.datetime(2024, 1, n)
    assert bag(jobs.crew_stays(spark, folder)) == Counter([
        ("ISS_PEOPLE_AdaB", "X", day(1), day(2), 2, day(5)),
        ("ISS_PEOPLE_Bo", "X", day(1), day(1), 1, day(2)),
        ("ISS_PEOPLE_Bo", "Y", day(2), day(2), 1, day(5)),
        ("ISS_PEOPLE_AdaB", "X", day(6), day(6), 1, None),
    ])


def test_copies_are_removed_once(spark, odd):
    target = run_folder(spark, "copies")
    got = jobs.remove_staging_duplicates(spark, odd, target=target).collect()
    for name in jobs.STAGING_TABLES:
        staged = read_staging(spark, f"{odd}/{name}.parquet")
        sets = defaultdict(list)
        for r in staged.collect():
            sets[r[:4] + r[6:]].append(r)
        last = lambda rows: max(rows, key=lambda r: (r._ingestion_timestamp, r._ingestion_date))
        expected = Counter((name, len(rows), *last(rows)) for rows in sets.values())
        assert Counter(tuple(r) for r in got if r.table_name == name) == expected
        assert bag(read_staging(spark, f"{target}/{name}")) == Counter(k[2:] for k in expected)
        again = duplicates.remove_duplicates(spark, f"{target}/{name}")
        assert again.where("n_copies > 1").isEmpty() and again.count() == len(expected)


def test_kept_records_are_written_once_and_survive_a_stop(spark, monkeypatch):
    # Made-up rows of two dates, one of them landed twice on the first.
    rows = [staging_row(i, None, f"2024-01-0{d}T0{h}:00:00") for i, d, h in (("a", 1, 1), ("a", 1, 2), ("b", 1, 1), ("c", 2, 1))]
    staging = run_folder(spark, "copies-stopped")
    sinks.append_staging(staging_df(spark, rows), staging)

    def stop(*_):
        raise RuntimeError("stopped before copies leave staging")

    with monkeypatch.context() as patched:
        patched.setattr(duplicates, "apply_change", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            duplicates.remove_duplicates(spark, staging)
    assert bag(read_staging(spark, staging)) == Counter(rows)
    kept = duplicates.remove_duplicates(spark, staging)
    assert bag(read_staging(spark, staging)) == bag(kept.drop("n_copies")) == Counter(rows[1:])
    # The result is read from the very copy that the table was changed by.
    assert all("/_changes/" in f for f in kept.inputFiles())
