"""Session conventions shared by every job.

All times in this library are UTC, so jobs pin the session time zone (and
write Parquet timestamps with usable statistics).  Tables a
job writes for itself (refresh targets, exports, lineage cuts) live under the
shared folder the cluster names in ``spark.checkpoint.dir``; the caller owns
that setting.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_conventions(spark: SparkSession) -> None:
    """Parse and format every timestamp in UTC, and write Parquet timestamps as
    INT64 microseconds, which keep the min/max statistics that let scans skip
    row groups (the legacy INT96 encoding has none).  Tables are compressed with
    Zstandard, as payload text takes much less room so than with Snappy.  Their
    rows take about eight times the room of their files: joins are planned by that,
    else the keys of a large load would pass through the driver to be broadcast."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if spark.conf.get("spark.sql.parquet.compression.codec", None) != "zstd":
        spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    if spark.conf.get("spark.sql.sources.fileCompressionFactor", None) != "8.0":
        spark.conf.set("spark.sql.sources.fileCompressionFactor", "8.0")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as the cluster names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store tables need a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint
    folder and return it read back: the plan is computed once and its lineage
    is cut (for tables that are about to be overwritten, or reused twice)."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    hadoop_path, files = _file_system(spark, path)
    if not files.exists(hadoop_path):
        return []
    return sorted(x.getPath().getName() for x in files.listStatus(hadoop_path) if x.isDirectory())


def put_mark(spark: SparkSession, path: str) -> None:
    """An empty file, for others to see that something is done."""
    hadoop_path, files = _file_system(spark, path)
    files.create(hadoop_path, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made."""
    hadoop_path, files = _file_system(spark, path)
    files.delete(hadoop_path, True)


@contextmanager
def scratch_copy(df: DataFrame, name: str = "scratch") -> Iterator[DataFrame]:
    """Like :func:`materialize` for the length of a ``with`` block: the copy is
    removed when the block succeeds, and left for inspection when it fails."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    remove_own(spark, path)
