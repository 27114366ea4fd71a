"""Which loads of a staging table a refresh has taken.

Each append to staging adds files of its own, so their names tell the loads apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import ENVELOPE, ENVELOPE_COLUMNS
from strata.session import path_exists


@contextmanager
def new_loads(spark: SparkSession, staging: str, noted: str) -> Iterator[DataFrame]:
    """The staging rows of files that ``noted`` does not list, for the length of a
    ``with`` block.  The files are added to the list when the block succeeds; rows of
    a block that failed come again.  Rows whose files have been merged since also
    come again, which changes nothing in tables that load from a mark on."""
    known = {r.file for r in spark.read.parquet(noted).collect()} if path_exists(spark, noted) else set()  # one row per file
    files = spark.read.schema(ENVELOPE).parquet(staging).inputFiles() if path_exists(spark, staging) else []
    new = sorted({unquote(x) for x in files} - known)
    if not new:
        yield spark.createDataFrame([], ENVELOPE)
        return
    yield spark.read.schema(ENVELOPE).option("basePath", staging).parquet(*new).select(*ENVELOPE_COLUMNS)
    spark.createDataFrame([(x,) for x in new], "file string").coalesce(1).write.mode("append").parquet(noted)
