"""Data-quality checks: planted defects are flagged and clean data is not."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import monitoring
from strata.sources.tables import read_staging, table_path

from helpers import staging_df, staging_row


def test_unique_and_not_null(spark):
    rows = [staging_row(i, "2024-01-01 00:00:00", "2024-01-01T00:00:01") for i in ["a", "a", "b", None, None, ""]]
    df = staging_df(spark, rows)
    assert [tuple(r) for r in quality.check_unique(df).collect()] == [("a", 2)]
    assert quality.check_not_null(df).count() == 2


def test_freshness_bounds(spark):
    as_of = dt.datetime(2024, 1, 2, 0, 0, 0)
    expected = {6 * 3600: "pass", 6 * 3600 + 1: "warn", 24 * 3600: "warn", 24 * 3600 + 1: "error"}
    for age, status in expected.items():
        t = (as_of - dt.timedelta(seconds=age)).isoformat(sep=" ")
        df = staging_df(spark, [staging_row("a", t, "2024-01-01T00:00:00"), staging_row("b", "junk", "2024-01-01T00:00:00")])
        got = quality.check_freshness(df, "t", as_of).first()
        assert got["status"] == status, (age, got)
        assert got["age_seconds"] == float(age)
    empty = staging_df(spark, [staging_row("a", None, "2024-01-01T00:00:00")])
    assert quality.check_freshness(empty, "t", as_of).first()["status"] == "error"


def _daily_rows(counts, start=dt.date(2024, 1, 1)):
    rows = []
    for i, n in enumerate(counts):
        day = start + dt.timedelta(days=i)
        for k in range(n):
            rows.append(staging_row(f"{i}-{k}", f"{day} 12:00:00", f"{day}T12:00:01"))
    return rows


def test_volume_anomalies_flag_spikes_and_silence(spark):
    base = [23, 25] * 7
    for last, flagged in [(24, False), (240, True), (0, True)]:
        df = staging_df(spark, _daily_rows(base + [last]))
        out = quality.check_volume_anomalies(df, dt.date(2024, 1, 16)).orderBy("day").collect()
        assert len(out) == 15
        assert out[-1]["is_anomaly"] is flagged, (last, out[-1])
        assert out[-1]["row_count"] == last
        assert not any(r["is_anomaly"] for r in out[:-1])
        assert out[5]["baseline_mean"] is None


def brute_force_gaps(times, first_day, last_day):
    """Per-day greatest silence, straight from the definition."""
    times = sorted(set(times))
    out = {}
    day = first_day
    while day <= last_day:
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        gaps = []
        for i, a in enumerate(times):
            if a.date() == day and i > 0:
                gaps.append((a - times[i - 1]).total_seconds())
        before = [a for a in times if a < midnight]
        if before:
            gaps.append((midnight - before[-1]).total_seconds())
        out[day] = max(gaps) if gaps else None
        day += dt.timedelta(days=1)
    return out


def test_freshness_anomalies_equal_brute_force_and_flag_long_silence(spark):
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(hours=h, minutes=(h * 7) % 13) for h in range(14 * 24)]
    day15 = start + dt.timedelta(days=14)
    times += [day15 + dt.timedelta(hours=h) for h in [0, 1, 11, 12, 13]]
    rows = [staging_row(str(i), t.isoformat(sep=" "), "2024-02-01T00:00:00") for i, t in enumerate(times)]
    rows.append(staging_row("dup", times[3].isoformat(sep=" "), "2024-02-01T00:00:00"))
    out = quality.check_freshness_anomalies(staging_df(spark, rows), dt.date(2024, 1, 16)).orderBy("day").collect()
    expected = brute_force_gaps(times, dt.date(2024, 1, 1), dt.date(2024, 1, 15))
    assert {r["day"]: r["max_gap_seconds"] for r in out} == expected
    assert out[-1]["is_anomaly"] is True
    assert not any(r["is_anomaly"] for r in out[:-1])


def test_freshness_anomalies_on_landed_table_equal_brute_force(spark, odd):
    staging = read_staging(spark, table_path(odd, "price_staging"))
    got = {r["day"]: r["max_gap_seconds"] for r in quality.check_freshness_anomalies(staging, "2024-04-01").collect()}
    ts = pd.to_datetime(
        [r[0] for r in staging.select("event_occurred_timestamp").collect() if r[0]], format="ISO8601"
    )
    times = [t.to_pydatetime() for t in ts]
    expected = brute_force_gaps(times, min(times).date(), dt.date(2024, 3, 31))
    assert got.keys() == expected.keys()
    assert all(abs(got[d] - expected[d]) < 1e-6 for d in got)


def test_schema_changes_report_added_removed_retyped(spark):
    from strata.schemas import ENVELOPE

    df = staging_df(spark, [staging_row("a", None, "2024-01-01T00:00:00",
                                        payload={"coin_name": "a", "price": "1", "currency": "gbp"})])
    df = df.drop("_raw_json").withColumn("extra", F.lit(1)).withColumn("_source_path", F.lit(2))
    out = {
        (r["column_name"], r["change"], r["baseline_type"], r["current_type"])
        for r in quality.check_schema_changes(spark, df, "t", ENVELOPE, ["coin_name", "price", "volume"]).collect()
    }
    assert out == {
        ("_raw_json", "removed", "string", None),
        ("extra", "added", None, "int"),
        ("_source_path", "retyped", "string", "int"),
        ("entity.currency", "added", None, None),
        ("entity.volume", "removed", None, None),
    }


def test_run_staging_checks_summarises_each_check(spark, odd):
    staging = read_staging(spark, table_path(odd, "price_staging"))
    out = {r["check_name"]: (r["status"], r["failing_rows"]) for r in monitoring.staging_checks(spark, staging, "price_staging").collect()}
    assert set(out) == set(monitoring.CHECK_NAMES)
    assert out["unique"] == ("fail", quality.check_unique(staging).count())
    assert out["not_null"] == ("fail", quality.check_not_null(staging).count())
    assert out["schema_changes"] == ("fail", 1)
    assert out["freshness"][0] in ("pass", "warn", "error")


def test_payload_key_profile_counts_missing_values(spark):
    rows = [
        staging_row("a", "2024-01-01 00:00:00", "2024-01-01T00:00:00", payload={"price": "None", "x": "1"}),
        staging_row("b", "2024-01-02 00:00:00", "2024-01-01T00:00:00", raw_entity='{"price": null}'),
        staging_row("c", None, "2024-01-01T00:00:00", raw_entity="{bad"),
    ]
    out = {r["key_name"]: r for r in monitoring.payload_key_profile(staging_df(spark, rows), "t").collect()}
    assert (out["price"]["rows_with_key"], out["price"]["rows_none"]) == (2, 2)
    assert str(out["price"]["last_seen"]) == "2024-01-02 00:00:00"
    assert out["x"]["rows_none"] == 0


def test_anomaly_checks_read_their_table_once(spark, scratch_dir):
    rows = [staging_row(f"e{i}", f"2024-01-{1 + 2 * i:02d} 10:00:00", "2024-01-01T00:00:00") for i in range(9)]
    staging_df(spark, rows).write.parquet(f"{scratch_dir}/staging")
    stored = spark.read.parquet(f"{scratch_dir}/staging")
    for check in (quality.check_volume_anomalies, quality.check_freshness_anomalies):
        found = check(stored, "2024-01-16")
        assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
        # Every day up to the last one counts, later rows don't.
        assert sorted(r["day"].day for r in found.collect()) == list(range(1, 16))
