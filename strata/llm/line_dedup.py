"""Remove lines that repeat in runs of three or more across a corpus.

Every three consecutive lines of a text are hashed.  Where such a window occurs
in several places, all but the first lose its lines; the lines covered by
overlapping windows merge.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _kept(lines: Column, starts: Column) -> Column:
    """``lines`` without the windows that begin at the ascending ``starts``: the
    stretch before each window and the one after the last."""
    bounds = F.concat(F.array(F.lit(-WINDOW)), starts, F.array(F.size(lines)))
    stretch = lambda i: F.slice(lines, bounds[i - 1] + WINDOW + 1, F.greatest(F.lit(0), bounds[i] - bounds[i - 1] - WINDOW))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(starts) + 1), stretch))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the remaining lines as text, and ``removed_lines``, their number.

    Places are ordered by id (nulls first), then by a hash of the text, then by
    line; of equal windows the first place stays.  Rows that repeat both id and
    text are one place and stay or go alike.  Texts of fewer than three lines
    have no window and stay whole, null and empty ones too; windows of blank
    lines don't count.  A column of the name ``removed_lines`` is replaced.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    own = docs.select(F.col(id_col).alias("doc_id"), key.alias("key"), _lines(F.col(text_col)).alias("lines"))
    after = lambda n: F.slice("lines", n + 1, F.greatest(F.size("lines"), F.lit(1)))
    zipped = F.arrays_zip(F.col("lines").alias("a"), after(1).alias("b"), after(2).alias("c"))
    windows = own.where(F.size("lines") >= WINDOW).select("doc_id", "key", F.posexplode(zipped).alias("line", "x"))
    windows = windows.where(F.col("x.c").isNotNull() & F.concat("x.a", "x.b", "x.c").rlike(r"[^\x20\x09-\x0D]"))
    windows = windows.select(F.struct("doc_id", "key", "line").alias("place"), F.xxhash64("x.a", "x.b", "x.c").alias("window"))

    places = windows.groupBy("window").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    repeated = materialize(places.where("n > 1").select("window", "first"), "repeated-lines")
    later = windows.join(repeated, "window").where(~F.col("place").eqNullSafe(F.col("first")))
    starts = later.groupBy(F.col("place.key").alias("key")).agg(F.array_sort(F.collect_set("place.line")).alias("starts"))

    joined = docs.select(F.struct("*").alias("row"), key.alias("key")).join(starts, "key", "left")
    lines = _lines(F.col("row")[text_col])
    joined = joined.withColumn("kept", F.when(F.col("starts").isNotNull(), _kept(lines, F.col("starts"))))
    text = F.when(F.col("kept").isNull(), F.col("row")[text_col]).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long")
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, removed.alias("removed_lines"))
