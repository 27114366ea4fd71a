"""Remove repeated and re-landed copies from a stored staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.store import apply_change, finish_changes, prepare_change
from strata.schemas import ENVELOPE_COLUMNS
from strata.sources.tables import read_staging

#: Columns in which copies may differ.
LOADED = ["_ingestion_timestamp", "_ingestion_date"]


def remove_duplicates(spark: SparkSession, staging: str) -> DataFrame:
    """Keep the copy of each record that was ingested last, and return all rows that
    the table now holds with ``n_copies``, how many there were.

    Only dates that lose rows are written again.  A job that stops partway loses no
    record, and running it again leaves the same table.  The rows to keep are written
    once, by date: as the change to the table, and as the result, for which they stay.
    """
    finish_changes(spark, staging, "_ingestion_date")
    table, record = read_staging(spark, staging), [c for c in ENVELOPE_COLUMNS if c not in LOADED]
    copies = table.groupBy(*record).agg(F.count("*").alias("n_copies"), F.max(F.struct(*LOADED)).alias("last"))
    kept = copies.select("n_copies", *(F.col(f"last.{c}").alias(c) if c in LOADED else c for c in ENVELOPE_COLUMNS))
    change = prepare_change(kept.hint("rebalance", "_ingestion_date"), staging, "_ingestion_date")
    kept = spark.read.schema(kept.schema).parquet(f"{change}/rows").select(*kept.columns)

    by_date = lambda df: df.groupBy("_ingestion_date").count()
    dates = by_date(table).exceptAll(by_date(kept)).select("_ingestion_date")
    dates = [r[0] for r in dates.collect()]  # a bounded calendar
    if dates:
        apply_change(table, staging, "_ingestion_date", change, dates)
    return kept
