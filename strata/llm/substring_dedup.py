"""Remove passages of fixed length or more that occur more than once.

Every window of ``window`` consecutive words is hashed (Rabin-Karp) and the
hashes are counted over the whole corpus in Spark.  Repeated windows of a text
merge into maximal intervals, which are cut out.

Hashes travel to the count as sorted columns of bytes, one row for a range of
hashes and a few megabytes of text: a tenth of the rows' cost, about eight
bytes a window.  A window repeated within those megabytes travels once, so a
passage that a third of the corpus shares doesn't fill one task.

Windows are compared by 64-bit hashes; in a corpus of n windows a given window
is taken for repeated by mistake with probability n / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import ngrams, slices, words_of

#: Windows that one task sorts together.
UNIT = 2_000_000
#: Bytes of text for each range of hashes, so that ranges are as large for any table.
RANGE_BYTES = 4 << 20

_HASHED = "range long, unit long, hashes binary, places binary, repeated binary"


def _pack(values: np.ndarray) -> bytes:
    """Ascending or small numbers as byte planes of their differences, so that
    Spark's compression removes the planes that are all zero."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _planes(values: np.ndarray) -> bytes:
    return values.astype(np.uint32).view(np.uint8).reshape(len(values), 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _same_as_neighbour(ordered: np.ndarray) -> np.ndarray:
    same = np.zeros(len(ordered), bool)
    equal = ordered[1:] == ordered[:-1]
    same[1:] |= equal
    same[:-1] |= equal
    return same


def _hash_windows(window: int, ranges: int):
    """Rows of hashes by range, and for each unit a row that says which text
    every window belongs to (its ``range`` is negative)."""

    def rows(unit: int, keys: list, counts: list, hashes: list) -> pa.RecordBatch:
        key, first = np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        value = np.concatenate(hashes)
        order = np.argsort(value)
        value = value[order]
        once = np.ones(len(value), bool)
        once[1:] = value[1:] != value[:-1]
        repeated = order[_same_as_neighbour(value)]
        value, order = value[once], order[once]
        bounds = [((i << 64) + ranges - 1) // ranges for i in range(1, ranges)]
        cuts = [0, *np.searchsorted(value, np.array(bounds, np.uint64)), len(value)]
        full = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
        parts = [slice(cuts[i], cuts[i + 1]) for i in full]
        return pa.RecordBatch.from_pydict(
            {
                "range": pa.array([*full, -1 - unit], pa.int64()),
                "unit": pa.array([unit] * (len(full) + 1), pa.int64()),
                "hashes": pa.array([*(_pack(value[p]) for p in parts), key.tobytes()], pa.binary()),
                "places": pa.array([*(_planes(order[p]) for p in parts), first.astype(np.int64).tobytes()], pa.binary()),
                "repeated": pa.array([*[None] * len(full), _planes(repeated)], pa.binary()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 32
        keys, counts, hashes, held = [], [], [], 0
        for batch in batches:
            key, texts = batch.column(0).to_numpy(), batch.column(1)
            for low, high in slices(texts):
                words = words_of(texts.slice(low, high - low))
                _, found = ngrams(words, window)
                keys.append(key[low:high])
                counts.append(np.maximum(np.diff(words.first) - window + 1, 0))
                hashes.append(found)
                held += len(found)
                if held >= UNIT:
                    yield rows(unit, keys, counts, hashes)
                    unit, keys, counts, hashes, held = unit + 1, [], [], [], 0
        if held:
            yield rows(unit, keys, counts, hashes)

    return run


def _find_repeats(table: pa.Table) -> pa.Table:
    """Of one range of hashes: the windows of each unit that another unit has too."""
    if table["range"][0].as_py() < 0:
        return table
    hashes = [_unpack(x.as_py(), np.uint64) for x in table["hashes"]]
    sizes = [len(x) for x in hashes]
    value = np.concatenate(hashes)
    order = np.argsort(value)
    repeated = np.zeros(len(value), bool)
    repeated[order[_same_as_neighbour(value[order])]] = True
    out = []
    for unit, places, found in zip(table["unit"], table["places"], np.split(repeated, np.cumsum(sizes)[:-1])):
        if found.any():
            out.append((unit.as_py(), _planes(_from_planes(places.as_py())[found])))
    return pa.table(
        {
            "range": pa.array([0] * len(out), pa.int64()),
            "unit": pa.array([x[0] for x in out], pa.int64()),
            "hashes": pa.nulls(len(out), pa.binary()),
            "places": pa.nulls(len(out), pa.binary()),
            "repeated": pa.array([x[1] for x in out], pa.binary()),
        }
    )


def _merge(window: int):
    """Of one unit: each text's repeated windows as maximal intervals of words."""

    def run(table: pa.Table) -> pa.Table:
        head = table.filter(pa.compute.is_valid(table["hashes"]))
        key = np.frombuffer(head["hashes"][0].as_py(), np.int64)
        first = np.frombuffer(head["places"][0].as_py(), np.int64)
        marked = np.zeros(first[-1], bool)
        for places in table["repeated"]:
            marked[_from_planes(places.as_py())] = True
        at = np.flatnonzero(marked)
        text = np.searchsorted(first, at, "right") - 1
        word = at - first[text]
        opens = np.ones(len(at), bool)
        opens[1:] = (text[1:] != text[:-1]) | (word[1:] > word[:-1] + window)
        closes = np.roll(opens, -1)
        text, low, high = text[opens], word[opens], word[closes] + window
        new = np.flatnonzero(np.diff(text, prepend=-1))
        lists = pa.array([*new, len(text)], pa.int32())
        return pa.table(
            {
                "key": pa.array(key[text[new]], pa.int64()),
                "low": pa.ListArray.from_arrays(lists, pa.array(low, pa.int64())),
                "high": pa.ListArray.from_arrays(lists, pa.array(high, pa.int64())),
            }
        )

    return run


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``key`` and the repeated word intervals ``low[i]:high[i]`` of every text
    that has any.  ``docs`` has the columns ``key`` (long) and ``text``; equal
    keys must go with equal texts.  It must be a stored table or follow from
    one row by row, so that a task that is run again sees the same rows."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    hashed = docs.select("key", "text").mapInArrow(_hash_windows(window, ranges), _HASHED)
    repeats = hashed.groupBy("range").applyInArrow(_find_repeats, _HASHED)
    spans = repeats.groupBy("unit").applyInArrow(_merge(window), "key long, low array<long>, high array<long>")
    return spans.groupBy("key").agg(F.first("low").alias("low"), F.first("high").alias("high"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, low, high in zip(batch.column(1), batch.column(2), batch.column(3)):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if low.is_valid:
                cuts = [0, *(x for pair in zip(low.as_py(), high.as_py()) for x in pair), len(words)]
                words = [w for i in range(0, len(cuts), 2) for w in words[cuts[i] : cuts[i + 1]]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), batch.column(2), batch.column(3)],
            ["doc_id", "n_words", "n_removed", "text", "low", "high"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``window`` words whose word
    sequence starts in another place too, in the same text or elsewhere; all
    occurrences go, the first included.

    One row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    the kept words joined by spaces as ``text``, and the removed intervals of
    words ``low[i]:high[i]`` (null if none).  A null or empty text has no words
    and yields an empty text; texts shorter than the window stay whole.  Rows
    that repeat, ids that are null or repeat, and further columns are allowed;
    repeated rows count as places of their own.  An empty table gives none.
    """
    own = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    schema = T.StructType(
        [
            own.schema["doc_id"],
            *(T.StructField(x, T.LongType()) for x in ("n_words", "n_removed")),
            T.StructField("text", T.StringType()),
            *(T.StructField(x, T.ArrayType(T.LongType())) for x in ("low", "high")),
        ]
    )
    joined = own.join(repeated_spans(own, window), "key", "left").select("doc_id", "text", "low", "high")
    return joined.mapInArrow(_cut, schema)
