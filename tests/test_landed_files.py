"""Landed files are read whole, or the job says which it cannot read."""

import json

import pytest

from strata.plans import monitoring, reports
from strata.sources import files

from helpers import staging_df, staging_row


@pytest.mark.parametrize("name", ["a/_x.json", "a/b/.x.json", "_a/x.json"])
def test_hidden_names_are_reported(spark, tmp_path, name):
    for path in ["a/b/one + two%.txt", name]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(json.dumps([{"band_name": "made-up band"}]))
        if path != name:
            rows = files.read_json_records(spark, str(tmp_path), ["band_name"]).collect()
            assert [r["file_path"].endswith("/a/b/one + two%.txt") for r in rows] == [True]
    with pytest.raises(ValueError, match="hidden"):
        files.read_json_records(spark, str(tmp_path), ["band_name"])


def test_distinct_entities_are_exact_for_small_days(spark):
    ids = [f"x{i % 3000}" for i in range(6000)] + [None]
    rows = [staging_row("e", "2024-01-01 00:00:00", "2024-01-01T00:00:00", entity_id=i) for i in ids]
    [row] = reports.approx_distinct_entities_per_day(staging_df(spark, rows), "t").collect()
    assert (row["n_rows"], row["approx_entities"]) == (6001, 3000)


def test_exchange_without_id_is_no_change(spark):
    bodies = ['[{"id": null, "name": "n"}, {"id": "a"}]', '[{"id": null, "name": "n"}, {"id": "b"}]']
    rows = [(i, "exchange_directory", 200, body, f"2024-01-0{i + 1} 00:00:00") for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, source_name string, status int, body string, fetched_at string")
    changes = monitoring.exchange_directory_changes(df).collect()
    assert sorted((r["exchange_id"], r["change"]) for r in changes) == [("a", "removed"), ("b", "added")]
