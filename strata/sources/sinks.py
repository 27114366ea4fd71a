"""Writers: staging appends, table rebuilds and file exports.

Spark writes a folder of part files per table.  Staging tables are Parquet
partitioned by ``_ingestion_date``, so incremental readers prune by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.schemas import ENVELOPE_COLUMNS

# Tab-separated text, readable back unchanged: quotes escaped by doubling, no
# backslash escapes, white space kept.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def append_staging(df: DataFrame, path: str) -> dict:
    """Append envelope rows to a staging table; an empty input adds nothing.

    Returns the rows written and those without an event id, observed during
    the write itself (no second pass over the data).
    """
    observed = Observation("staging_append")
    (
        df.select(*ENVELOPE_COLUMNS)
        # Counted after the rebalance: below it, the optimizer drops the counter of an empty input.
        .hint("rebalance", "_ingestion_date")
        .observe(
            observed,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("event_id").isNull()).alias("null_ids"),
        )
        .write.mode("append")
        .partitionBy("_ingestion_date")
        .parquet(path)
    )
    return observed.get


def rebuild_table(df: DataFrame, path: str) -> None:
    """Replace a table with a query's result."""
    df.write.mode("overwrite").parquet(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line, NULL fields written as null, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated UTF-8 with a header row, replacing earlier output."""
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)
