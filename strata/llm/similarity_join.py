"""Join a table with itself on the Jaccard similarity of its texts' shingles.

Chosen-path join.  Texts are split recursively by shingles that they share: in
every run a text follows a path of sampled shingles (each the smallest under a
hash function of its own, so that two texts of similarity s choose the same one
with probability s).  A group that is small enough stops splitting and its
members are compared pair by pair; runs repeat until a pair at the threshold is
found with the wanted probability.

Comparisons within groups use sketches and only tell which texts may be linked.
Connected texts then meet once more, and their whole shingle sets decide.  Equal
texts are one member throughout.  Groups that no shingle can split, such as
thousands of near copies, are compared block by block in many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import connected_components
from strata.llm.groups import blocks, pairs, roots, whole_groups
from strata.llm.words import mix, shingles, slices, words_of
from strata.session import materialize

#: Hash functions of a text's sketch; paths use the first of them.
SKETCH = 64
#: Shingles on the longest path.
DEPTH = 3
#: A group of more texts is split again.
SMALL_GROUP = 128
#: Texts in a block of a group that is compared in many tasks.
BLOCK = 400

_MULTIPLIERS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2), 1 << 19):
                words = words_of(batch.column(2).slice(low, high - low))
                text, found = shingles(words, width)
                full, first, size = np.unique(text, return_index=True, return_counts=True)
                if len(full) == 0:
                    continue
                small = (found >> np.uint64(32)).astype(np.uint32)
                sketch = np.stack([np.minimum.reduceat(small * m, first) for m in _MULTIPLIERS], axis=1)
                # Equal word sequences have equal sums of their shingles' hashes by place.
                place = np.arange(len(text), dtype=np.uint64) - np.repeat(first, size).astype(np.uint64)
                same = mix(np.add.reduceat(mix(found + place * np.uint64(0x9E3779B97F4A7C15)), first))
                rows = pa.array(full + low)
                yield pa.RecordBatch.from_arrays(
                    [
                        pc.take(batch.column(0), rows),
                        pc.take(batch.column(1), rows),
                        pa.array(same.view(np.int64)),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                    ],
                    ["doc_id", "key", "node", "sketch"],
                )

    return run


def _paths(nodes: DataFrame, runs: int) -> DataFrame:
    """``node``, ``run`` and the paths of 1 to DEPTH shingles as hashes."""
    token = lambda run, level: F.substring("sketch", (run * DEPTH + level) * 4 + 1, 4)
    paths = [[F.xxhash64(F.lit(r), *(token(r, i) for i in range(level + 1))) for level in range(DEPTH)] for r in range(runs)]
    one = lambda path: F.struct(*(p.alias(f"path{i}") for i, p in enumerate(path)))
    return nodes.select("node", F.explode(F.array(*(one(p) for p in paths))).alias("run")).select("node", "run.*")


def _groups(nodes: DataFrame, runs: int) -> DataFrame:
    """``node``, ``grp`` and ``size`` of the groups with two members or more: each
    run splits a text's group until it is small or the path ends."""
    members = _paths(nodes, runs).withColumn("grp", F.col("path0"))
    for level in range(1, DEPTH):
        large = members.groupBy("grp").count().where(F.col("count") > SMALL_GROUP).select(F.col("grp").alias("large"))
        members = materialize(
            members.join(large, F.col("grp") == F.col("large"), "left")
            .withColumn("grp", F.when(F.col("large").isNull(), F.col("grp")).otherwise(F.col(f"path{level}")))
            .drop("large", f"path{level}"),
            "groups",
        )
    sizes = members.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    return members.select("node", "grp").join(sizes, "grp")


def _likely(threshold: float):
    """Edges between members of a part whose sketches agree well enough."""
    agree = SKETCH * threshold - 4 * math.sqrt(SKETCH * threshold * (1 - threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            part, side, node = (table.column(i).to_numpy() for i in range(3))
            sketch = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint32).reshape(-1, SKETCH).astype(np.uint8)
            found = [(np.zeros(0, int), np.zeros(0, int))]
            for left, right in pairs(part, side):
                near = np.count_nonzero(sketch[left] == sketch[right], axis=1) >= agree
                found.append((left[near], right[near]))
            root = roots(len(part), *(np.concatenate(x) for x in zip(*found)))
            linked = np.flatnonzero(root != np.arange(len(part)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return run


def _sets(width: int):
    """Each text's distinct shingles as one binary value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for low, high in slices(batch.column(0)):
                words = words_of(batch.column(0).slice(low, high - low))
                text, hashes = shingles(words, width)
                found += [np.unique(x).tobytes() for x in np.split(hashes, np.searchsorted(text, np.arange(1, high - low)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())], [*batch.schema.names[1:], "shingles"])

    return run


def _exact(threshold: float):
    """For members of a part: the copies that they are linked to, and the
    smallest member connected to them."""

    def run(table: pa.Table) -> pa.Table:
        node, side, copies = (table[x].to_numpy() for x in ("node", "side", "copies"))
        order = np.argsort(node)
        node, side, copies = node[order], side[order], copies[order]
        sets = [np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in order]
        size = np.array([len(x) for x in sets])
        member = np.repeat(np.arange(len(sets)), size)
        _, shingle, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = often[shingle] > 1
        member, shingle = member[shared], (np.cumsum(often > 1) - 1)[shingle[shared]]
        by = np.argsort(shingle, kind="stable")
        member, shingle = member[by], shingle[by]
        common, wide = np.zeros((len(sets), len(sets)), np.float32), 4096
        for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, wide):
            some = slice(*np.searchsorted(shingle, [low, low + wide]))
            has = np.zeros((len(sets), wide), np.float32)
            has[member[some], shingle[some] - low] = 1
            common += has @ has.T
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3
        linked &= (side[:, None] == -1) | (side[:, None] != side[None, :])
        np.fill_diagonal(linked, False)
        root = roots(len(sets), *np.nonzero(linked))
        return pa.table({"node": node, "links": linked.astype(np.int64) @ copies, "root": node[root]})

    return run


def _placed(own: DataFrame, threshold: float, width: int, recall: float) -> DataFrame:
    """``root``, a number for its class, and ``n_links`` of each row that has a word."""
    fields = [own.schema["doc_id"], T.StructField("key", T.LongType()), T.StructField("node", T.LongType()), T.StructField("sketch", T.BinaryType())]
    sketched = materialize(own.mapInArrow(_sketch(width), T.StructType(fields)), "sketches")
    nodes = sketched.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
    nodes = materialize(nodes, "texts")

    groups = blocks(_groups(nodes, runs_needed(threshold, recall)), BLOCK)
    met = groups.join(nodes.select("node", "sketch"), "node").select("part", "side", "node", "sketch")
    likely = met.repartition("part").sortWithinPartitions("part").mapInArrow(_likely(threshold), "a long, b long")
    near = connected_components(likely).withColumnRenamed("root", "grp")

    sizes = near.groupBy("grp").agg(F.count("*").alias("size"))
    members = near.join(sizes, "grp").join(nodes.select("node", "key", "copies"), "node")
    texts = own.select("key", "text").join(members, "key").select("text", "node", "copies", "grp", "size")
    sets = texts.mapInArrow(_sets(width), "node long, copies long, grp long, size long, shingles binary").dropDuplicates(["node"])
    exact = blocks(sets, BLOCK).groupBy("part").applyInArrow(_exact(threshold), "node long, links long, root long")
    exact = materialize(exact, "links")

    classes = connected_components(exact.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(classes, "node", "left").join(links, "node", "left")
    known = known.select("node", F.coalesce("root", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return materialize(sketched.select("doc_id", "key", "node").join(known, "node").select("doc_id", "key", "root", "n_links"), "classes")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))


def similarity_classes(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link the rows of ``docs`` whose sets of ``width``-word shingles have a
    Jaccard similarity of ``threshold`` or more.

    One row for each row of ``docs``: ``doc_id``; ``class_id``, the smallest id
    among all rows connected to it by links; and ``n_links``, the number of
    other rows that it is linked to itself, copies included.  Every reported
    link is exact; one at the threshold is found with probability ``recall`` at
    least, and closer ones more surely.

    Texts of fewer words than ``width`` have one shingle of all their words.  A
    null or empty text has no words and is linked to nothing: its ``class_id``
    is its own id.  Rows may repeat and then link to each other; ids may be
    null or repeat; further columns are ignored.  An empty table gives none.
    """
    own = _keyed(docs, id_col, text_col)
    placed = _placed(own, threshold, width, recall)
    least = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    found = placed.join(least, "root").select("doc_id", "class_id", "n_links")
    wordless = own.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return found.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def one_of_each_class(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each class of linked rows (a null
    id counts as the largest), one of them if id and text repeat.  Rows without
    a word stay."""
    placed = _placed(_keyed(docs, id_col, text_col), threshold, width, recall).where("n_links > 0")
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    others = placed.join(first, "root").select("key", (F.col("first.key") == F.col("key")).alias("first")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key")).join(others, "key", "left")
    single = rows.where("first").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    return rows.where("first is null").select("row.*").unionByName(single)
