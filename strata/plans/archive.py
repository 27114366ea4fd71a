"""Move old staging rows to an archive and tidy what stays.

Staging is an append-only log, so a row's place is its file.  A run first notes
which files it is about to archive, as a batch; then it writes the batch's rows to
a JSON Lines folder of its own; only then do these rows leave staging.  A run that
stopped partway is finished by the next one: a noted batch is written again until
it is complete, and rows of files in a complete batch are dropped from staging.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.store import finish_changes, replace_partitions
from strata.plans.transfer import read_jsonl
from strata.schemas import ENVELOPE, ENVELOPE_COLUMNS
from strata.session import path_exists, scratch_copy

DATE = "_ingestion_date"
NOTES = "batch string, file string"
#: Files below this many bytes are merged where a date has several.
SMALL_FILE = 8 << 20


def _notes(spark: SparkSession, archive: str) -> DataFrame:
    """Which staging files each batch holds."""
    path = f"{archive}/files"
    return spark.read.schema(NOTES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], NOTES)


def _staged(spark: SparkSession, staging: str) -> DataFrame:
    # One task gives its files of several dates the same name.
    file = F.concat_ws("/", DATE, "_metadata.file_name").alias("file")
    return spark.read.schema(ENVELOPE).parquet(staging).select(*ENVELOPE_COLUMNS, file, F.col("_metadata.file_size").alias("bytes"))


def archive_before(spark: SparkSession, staging: str, archive: str, cutoff: str) -> None:
    """Move the rows of the staging table whose ingestion date sorts before
    ``cutoff`` to ``archive``, and merge small files of the same date."""
    finish_changes(spark, staging, DATE)
    rows = _staged(spark, staging)
    # One row for each file, so a single part file that appears at once.
    new = rows.where(F.col(DATE) < cutoff).select("file").distinct().join(_notes(spark, archive), "file", "left_anti")
    with scratch_copy(new.select(F.lit(uuid.uuid4().hex).alias("batch"), "file").coalesce(1), "archive-files") as new:
        if not new.isEmpty():
            new.coalesce(1).write.mode("append").parquet(f"{archive}/files")

    notes = _notes(spark, archive)
    for (batch,) in notes.select("batch").distinct().collect():  # one for each earlier run
        target = f"{archive}/rows/batch={batch}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            files = notes.where(F.col("batch") == batch).select("file")
            moved = rows.join(files, "file", "left_semi").select(*ENVELOPE_COLUMNS)
            moved.write.mode("overwrite").option("ignoreNullFields", "false").json(target)

    archived = rows.join(notes, "file", "left_semi").select(DATE).distinct()
    small = rows.where(F.col("bytes") < SMALL_FILE).groupBy(DATE).agg(F.count_distinct("file").alias("files"))
    scattered = small.where("files > 1").select(DATE)
    dates = [d for (d,) in archived.union(scattered).distinct().collect()]  # a bounded calendar
    if dates:
        known = F.col(DATE).isin([d for d in dates if d is not None])
        inside = known | F.col(DATE).isNull() if None in dates else known
        kept = rows.where(inside).join(notes, "file", "left_anti").select(*ENVELOPE_COLUMNS)
        replace_partitions(kept.hint("rebalance", DATE), staging, DATE, dates)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived rows (none before the first run)."""
    path = f"{archive}/rows"
    return read_jsonl(spark, path) if path_exists(spark, path) else spark.createDataFrame([], ENVELOPE)
