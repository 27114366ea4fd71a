"""Keyed layer tables on Parquet with high-water marks and upserts.

A layer table is a Parquet folder partitioned by the month or UTC date of its
event time, or, for tables whose rows change their time but not their key, by a
hash of the key.  An upsert replaces stored rows
whose key is in the delta, keeps the rest and adds new keys.  It looks the keys
up by reading only the key and partition columns, then reads and rewrites only
the partitions it changes.  Their new content is first written in full beside
them and replaces them in one step: a job that stops later loses nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from strata.session import checkpoint_root, folders_in, path_exists, put_mark, remove_own, scratch_copy, use_conventions

# Partition column of each way to divide a table.
PARTITIONS = {
    "month": StructField("_event_month", DateType()),
    "day": StructField("_event_date", DateType()),
    "key": StructField("_key_bucket", IntegerType()),
}
#: Folder of a table for changes that are being made, and the mark of those that have been.
CHANGES, DONE = "_changes", "done"
# The folder name of rows whose partition value is NULL.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(df: DataFrame, path: str, part: str, values: list) -> None:
    """Make ``df`` the content of the partitions ``values`` of the table at ``path``.

    All of ``df`` is first written beside the partitions, in a folder that readers
    pass over, divided as the table is: copying it there needs no shuffle.  The change counts from the moment that this copy is complete: should
    the job stop while partitions are being replaced, :func:`finish_changes` makes
    up for it.
    """
    change = prepare_change(df, path, part)
    apply_change(df, path, part, change, values)
    remove_own(df.sparkSession, f"{change}/rows")
    remove_own(df.sparkSession, change)


def prepare_change(df: DataFrame, path: str, part: str) -> str:
    """Write ``df``, divided as the table at ``path`` is, as the ``rows`` of a new change to
    it; returns the folder of the change, which does nothing until it is applied."""
    change = f"{path}/{CHANGES}/{uuid.uuid4().hex}"
    df.write.partitionBy(part).parquet(f"{change}/rows")
    return change


def apply_change(table: DataFrame, path: str, part: str, change: str, values: list) -> None:
    """Replace the partitions ``values`` of the table at ``path``, which has the columns of
    ``table``, by those of a prepared change."""
    spark = table.sparkSession
    # With all columns, as rows that leave every partition empty have no file to tell them.
    columns = StructType([StructField(f.name, f.dataType) for f in table.schema])
    listed = [tuple(x if c == part else None for c in table.columns) for x in values]
    spark.createDataFrame(listed, columns).write.parquet(f"{change}/values")
    _apply(spark, path, part, change)


def finish_changes(spark: SparkSession, path: str, part: str) -> None:
    """Apply the changes to the table at ``path`` that an earlier job wrote in full but
    stopped applying.  Applying one twice does no harm."""
    for name in folders_in(spark, f"{path}/{CHANGES}"):
        change = f"{path}/{CHANGES}/{name}"
        complete = all(path_exists(spark, f"{change}/{x}/_SUCCESS") for x in ("rows", "values"))
        if complete and not path_exists(spark, f"{change}/{DONE}"):
            _apply(spark, path, part, change)


def _apply(spark: SparkSession, path: str, part: str, change: str) -> None:
    given = spark.read.parquet(f"{change}/values")
    values = [r[0] for r in given.select(part).collect()]  # one row per partition
    # Changes of earlier versions list the partition column alone, and their rows tell the others.
    reader = spark.read.schema(given.schema) if len(given.columns) > 1 else spark.read
    rows = reader.parquet(f"{change}/rows").where(among(part, values))
    filled = {r[0] for r in rows.select(part).distinct().collect()}
    nothing = rows.drop(part).where("false")

    def empty(value) -> None:
        folder = f"{path}/{part}={NULL_FOLDER if value is None else value}"
        if path_exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(empty, [value for value in values if value not in filled]))
    writer = rows.write.mode("overwrite").partitionBy(part)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    put_mark(spark, f"{change}/{DONE}")


def among(part: str, values: list) -> Column:
    """A filter on partition values that reaches the scan as literals."""
    known = F.col(part).isin([v for v in values if v is not None])
    return known | F.col(part).isNull() if None in values else known


class LayerTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        time_col: str = "event_occurred_timestamp",
        divide_by: str = "month",
        buckets: int = 16,
    ):
        """``divide_by`` is 'month', 'day' or 'key' and must stay the same for a
        stored table, as must the number of ``buckets`` that keys are dealt to.  An
        upsert rewrites whole partitions, so take 'day' for a feed whose months are
        too large to write again at each load, and 'key' only where most loads bring
        most keys anyway."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.time_col = time_col
        self.divide_by = divide_by
        self.buckets = buckets
        self.part = PARTITIONS[divide_by].name
        checkpoint_root(spark)
        use_conventions(spark)

    # -- reading

    def _stored(self) -> DataFrame:
        full = StructType([*self.schema.fields, PARTITIONS[self.divide_by]])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        finish_changes(self.spark, self.path, self.part)
        return self.spark.read.schema(full).parquet(self.path)

    def read(self) -> DataFrame:
        """The stored rows (no rows when the table does not exist yet)."""
        return self._stored().select(*self.schema.fieldNames())

    def mark(self) -> str | None:
        """The greatest non-NULL event time stored, as text; None when there is none.

        With partitions by time only the newest one's times are read.
        """
        stored = self._stored()
        newest = F.date_format(F.max(self.time_col), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        if self.divide_by != "key":
            # The partition column alone needs no column data.
            top = stored.agg(F.max(self.part)).first()[0]
            if top is None:
                return None
            stored = stored.where(F.col(self.part) == F.lit(top))
        return stored.agg(newest).first()[0]

    def newer_than(self, mark: str | None) -> DataFrame:
        """Stored rows strictly newer than ``mark`` (all rows when there is no mark)."""
        stored = self._stored()
        if mark is not None:
            stored = stored.where(F.col(self.time_col) > F.to_timestamp(F.lit(mark)))
            if self.divide_by != "key":
                first = mark[:10] if self.divide_by == "day" else mark[:7] + "-01"
                stored = stored.where(F.col(self.part) >= F.to_date(F.lit(first)))
        return stored.select(*self.schema.fieldNames())

    # -- writing

    def _with_part(self, df: DataFrame) -> DataFrame:
        if self.divide_by == "key":
            value = F.pmod(F.hash(self.key), F.lit(self.buckets))
        else:
            value = F.trunc(self.time_col, "month") if self.divide_by == "month" else F.to_date(self.time_col)
        return df.select(*self.schema.fieldNames(), value.alias(self.part))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        # Rebalance on the partition column: adaptive execution packs small
        # partitions into few tasks and splits a hot one over several writers.
        rows = self._with_part(df).hint("rebalance", self.part)
        rows.write.mode("overwrite").partitionBy(self.part).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Add rows with keys that the table doesn't hold."""
        self._with_part(df).write.mode("append").partitionBy(self.part).parquet(self.path)

    def _holding(self, stored: DataFrame, keys: DataFrame) -> tuple[DataFrame, list]:
        """Rows of ``stored`` with one of ``keys``, and the partitions they are in
        (one value per month, day or bucket)."""
        rows = stored.join(keys, F.col(self.key).eqNullSafe(F.col("_k")), "left_semi")
        return rows, [r[0] for r in rows.select(self.part).distinct().collect()]

    def matching(self, keys: DataFrame) -> DataFrame:
        """Stored rows whose key is in ``keys`` (column ``_k``; NULL matches NULL).
        Whole rows are read only from the partitions that hold such keys."""
        rows, partitions = self._holding(self._stored(), keys)
        return rows.where(among(self.part, partitions)).select(*self.schema.fieldNames())

    def upsert(
        self, delta: DataFrame, replace_null_key: bool = False, delete_keys: DataFrame | None = None
    ) -> None:
        """Replace stored rows by key with ``delta`` rows (unique per non-NULL key).

        A NULL key never matches, unless ``replace_null_key``: then a delta row
        with a NULL key replaces the stored NULL-key rows (for deltas ranked
        together with the stored rows).  Stored rows whose key is in the first
        column of ``delete_keys`` are removed, a NULL key among them too.
        """
        if not path_exists(self.spark, self.path):
            self.overwrite(delta)
            return
        with scratch_copy(self._with_part(delta), "upsert-delta") as rows:
            keys = rows.select(F.col(self.key).alias("_k"))
            if not replace_null_key:
                keys = keys.where("_k is not null")
            if delete_keys is not None:
                keys = keys.union(delete_keys)
            keys = keys.distinct()
            stored = self._stored()
            _, old = self._holding(stored, keys)
            touched = list({*old, *(r[0] for r in rows.select(self.part).distinct().collect())})
            if touched:
                rest = stored.where(among(self.part, touched))
                rest = rest.join(keys, F.col(self.key).eqNullSafe(F.col("_k")), "left_anti")
                # What stays is divided already, so only the new rows are rebalanced.
                replace_partitions(rest.unionByName(rows.hint("rebalance", self.part)), self.path, self.part, touched)
