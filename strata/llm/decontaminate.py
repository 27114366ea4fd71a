"""Find the texts of a benchmark inside the documents of a corpus.

A short item inside a long document has a tiny Jaccard similarity with it, so
documents are partitioned by size and their MinHash signatures grow with it: a
document of up to ``u`` shingles has ``u`` bins or more, each with the smallest
hash that falls into it.  An item is a candidate where one of its rarest shingles
is in the signature; the share of the item's shingles that the whole document
holds then decides.  So many are looked for that some would be there even if all
that the document may lack were among them; an opening that many items share is
thus passed over.  Signatures keep every shingle of items that are too short to be
found by a few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import shingles, slices, words_of

#: Item shingles up to which the items are sent to every executor (16 bytes
#: each); larger benchmarks are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000
#: Items of fewer shingles are short.
SHORT = 8


def _by_text(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's shingles, ascending; repeats stay."""
    for low, high in slices(texts):
        text, hashes = shingles(words_of(texts.slice(low, high - low)), width)
        for own in np.split(hashes, np.searchsorted(text, np.arange(1, high - low))):
            yield np.sort(own)


def bins_per_shingle(fewest: int, threshold: float, recall: float) -> int:
    """Bins for each shingle of a document, a power of two, so that an item of
    ``fewest`` shingles with ``threshold`` of them in the document has one in
    its signature with probability ``recall``."""
    each = 1 - (1 - recall) ** (1 / max(1, math.ceil(threshold * fewest)))
    bins = 1
    while bins * (1 - math.exp(-1 / bins)) < each:
        bins *= 2
    return bins


def _signatures(width: int, bins: int, always: np.ndarray):
    """The smallest hash of each bin, and those in ``always`` (ascending)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own in _by_text(batch.column(1), width):
                size_class = max(len(own) - 1, 0).bit_length()
                place = own >> np.uint64(64 - max(1, size_class + bins.bit_length() - 1))
                kept = np.diff(place, prepend=~place[:1]) != 0
                if len(always):
                    kept |= always[np.minimum(np.searchsorted(always, own), len(always) - 1)] == own
                found.append(own[kept].view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["key", "signature"])

    return run


def _item_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(x).view(np.int64) for x in _by_text(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "shingles"])

    return run


def _contained(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for own, items in zip(_by_text(batch.column(1), width), batch.column(2)):
                sets = [np.asarray(x["shingles"].values).view(np.uint64) for x in items]
                shares.append([float(np.isin(x, own).mean()) for x in sets])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(shares, pa.list_(pa.float64()))], ["doc", "items", "shares"])

    return run


def _pairs(docs: DataFrame, items: DataFrame, threshold: float, width: int, recall: float, id_col: str, text_col: str, item_id_col: str, item_text_col: str) -> DataFrame:
    """``doc_id``, the row's ``key``, ``item_id`` and ``containment``."""
    own = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    set_type = T.StructType([wanted.schema["item_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = wanted.mapInArrow(_item_sets(width), set_type).where(F.size("shingles") > 0).withColumn("item", F.xxhash64("item_id", "shingles"))
    size, short = F.size("shingles"), F.size("shingles") < SHORT
    fewest, shortest, total, in_short = sets.agg(F.min(F.when(~short, size)), F.min(size), F.sum(size), F.sum(F.when(short, size))).first()
    shipped = F.broadcast if (total or 0) <= BROADCAST_SHINGLES else lambda df: df
    always = np.zeros(0, np.uint64)
    if (in_short or 0) > BROADCAST_SHINGLES:
        fewest = shortest  # too many to send: then bins are fine enough for them
    elif in_short:
        rows = sets.where(short).select(F.explode("shingles").alias("hash")).distinct().collect()
        always = np.sort(np.array([r.hash for r in rows], np.int64).view(np.uint64))

    bins = bins_per_shingle(fewest or SHORT, threshold, recall)
    signatures = own.select("key", "text").mapInArrow(_signatures(width, bins, always), "key long, signature array<long>")
    sure = math.ceil(math.log(1 - recall) / math.log(1 - bins * (1 - math.exp(-1 / bins))))
    hashes = sets.select("item", (size - F.ceil(threshold * size - 1e-9) + sure).alias("wanted"), F.explode("shingles").alias("hash"))
    hashes = hashes.join(hashes.groupBy("hash").agg(F.count("*").alias("often")), "hash")
    rarest = F.row_number().over(Window.partitionBy("item").orderBy("often", "hash"))
    hashes = hashes.withColumn("rank", rarest).where("rank <= wanted").select("item", "hash")
    met = signatures.select("key", F.explode("signature").alias("hash")).join(shipped(hashes), "hash").select("key", "item").distinct()
    asked = met.join(shipped(sets), "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))

    both = own.join(asked, "key").select(F.struct("doc_id", "key").alias("doc"), "text", "items")
    schema = T.StructType([both.schema["doc"], both.schema["items"], T.StructField("shares", T.ArrayType(T.DoubleType()))])
    pairs = both.mapInArrow(_contained(width), schema).select("doc", F.explode(F.arrays_zip("items", "shares")).alias("x"))
    pairs = pairs.select("doc.*", F.col("x.items.item_id").alias("item_id"), F.col("x.shares").alias("containment"))
    return pairs.where(F.col("containment") >= threshold)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item that has at least
    ``threshold`` of its distinct ``width``-word shingles in a document.

    Shares are exact; a pair is found with probability ``recall`` or more.
    Texts of fewer words than ``width`` have one shingle of all their words, so a
    very short item is found in documents of just those words.  Null or empty
    texts match nothing.  Repeated rows are reported once for each different
    pair of ids; further columns are ignored.  Either table may be empty.
    """
    pairs = _pairs(docs, items, threshold, width, recall, id_col, text_col, item_id_col, item_text_col)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which ``find_benchmark_items`` finds nothing."""
    found = _pairs(docs, items, threshold, width, recall, id_col, text_col, "item_id", "text").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"))
    return rows.join(found, "key", "left_anti").select("row.*")
