"""The one-job daily replay equals running the incremental bronze load once per
ingestion date (the literal, sequential definition)."""

from pyspark.sql import functions as F

from strata.plans import refresh, replay
from strata.session import run_folder
from strata.sources.tables import read_staging, table_path

from helpers import bag, staging_df, staging_row


def sequential_replay(spark, staging):
    layers = refresh.Layers(spark, run_folder(spark, "replay-loop"), refresh.PRICE)
    dates = sorted(r[0] for r in staging.select("_ingestion_date").distinct().collect())
    for d in dates:
        refresh.load_bronze(layers, staging.where(F.col("_ingestion_date") <= F.lit(d)))
    return layers.bronze_rows()


def test_replay_matches_loop_on_planted_cases(spark):
    # Made-up staging rows: NULL times ahead of real ones, a NULL id on several
    # dates, a late arrival and a conflicting copy of an id.
    rows = [
        staging_row("a", None, "2024-01-01T01:00:00"),
        staging_row("a", "2024-01-01 00:30:00", "2024-01-01T02:00:00"),
        staging_row(None, "2024-01-01 00:10:00", "2024-01-01T03:00:00"),
        staging_row("b", "2024-01-02 05:00:00", "2024-01-02T05:00:01"),
        staging_row("a", "2024-01-02 06:00:00", "2024-01-02T06:00:01"),
        staging_row(None, "2024-01-02 07:00:00", "2024-01-02T07:00:01"),
        staging_row("c", "2024-01-02 01:00:00", "2024-01-03T01:00:01"),
        staging_row("d", "2024-01-03 09:00:00", "2024-01-03T09:00:01"),
        staging_row("d", "2024-01-03 09:00:00", "2024-01-03T09:00:01", raw_entity="{bad"),
        staging_row("e", "2024-01-03 09:00:00.5", "2024-01-04T00:00:01"),
        staging_row(None, None, "2024-01-04T00:00:02"),
        staging_row("b", "2024-01-04 10:00:00", "2024-01-04T10:00:01"),
    ]
    staging = staging_df(spark, rows)
    assert bag(replay.replay_daily_bronze(staging)) == bag(sequential_replay(spark, staging))


def test_replay_matches_loop_when_first_runs_have_no_mark(spark):
    rows = [
        staging_row("a", None, "2024-01-01T01:00:00"),
        staging_row(None, None, "2024-01-01T02:00:00"),
        staging_row("a", "2024-01-02 00:30:00", "2024-01-02T02:00:00"),
        staging_row(None, "2024-01-02 01:00:00", "2024-01-02T03:00:00"),
        staging_row("b", "2024-01-02 02:00:00", "2024-01-03T03:00:00"),
        staging_row("c", "2024-01-03 02:00:00", "2024-01-03T04:00:00"),
    ]
    staging = staging_df(spark, rows)
    assert bag(replay.replay_daily_bronze(staging)) == bag(sequential_replay(spark, staging))


def test_replay_matches_loop_on_landed_sample(spark, odd):
    staging = read_staging(spark, table_path(odd, "price_staging")).where(
        F.col("_ingestion_date") <= F.lit("2023-01-12")
    )
    assert bag(replay.replay_daily_bronze(staging)) == bag(sequential_replay(spark, staging))


def test_replay_shuffles_staged_rows_only_to_rank_them(spark):
    rows = [
        staging_row("a", "2024-01-01 00:30:00", "2024-01-01T02:00:00"),
        staging_row("b", "2024-01-02 02:00:00", "2024-01-02T03:00:00"),
        staging_row("c", "2024-01-03 02:00:00", "2024-01-03T04:00:00"),
    ]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = replay.replay_daily_bronze(staging_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
