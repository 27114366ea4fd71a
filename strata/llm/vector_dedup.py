"""Link vectors of the same label that point in nearly the same direction.

Every vector is turned by random rotations.  The signs of its turned components are
its binary code; a correction factor stored with it makes the product of a code and
another turned vector an unbiased estimate of the cosine of the two, and gives bounds
on the estimate's error.

Vectors meet where some run of signs is equal.  Estimates then tell which pairs could
reach the threshold within these bounds.  Only vectors connected by such pairs are
computed again, exactly.  Equal vectors are one member throughout, and large groups
are compared block by block in many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.groups import blocks, pairs, roots, whole_groups
from strata.llm.words import mix
from strata.session import materialize

#: Width of the bounds in standard deviations: a pair beyond them is missed once in 15,000.
CONFIDENCE = 4
#: Vectors in a block of a group that is compared in many tasks.
BLOCK = 1000


@lru_cache
def _rotations(size: int, signs: int) -> np.ndarray:
    """Random rotations of vectors of ``size`` components, one below the other,
    with ``signs`` rows or more; the same in every task."""
    draw = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(draw.normal(size=(size, size)))[0] for _ in range(-(-signs // size))])


def runs_needed(threshold: float, signs: int, recall: float) -> int:
    """Runs of ``signs`` signs after which a pair at the threshold has met with
    probability ``recall``."""
    same = (1 - math.acos(threshold) / math.pi) ** signs
    return math.ceil(math.log(1 - recall) / math.log(1 - same))


def _codes(signs: int, runs: int):
    """Each vector's binary code with its correction factor and the deviation of its
    estimates; its turned components in whole steps; and where it meets others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, kind = batch.column(0), batch.column(1).to_numpy()
            sizes = pa.compute.list_value_length(batch.column(2)).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = batch.column(2).take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                turned = _unit(vectors) @ _rotations(int(size), max(int(size), signs * runs)).T
                first = turned[:, :size]
                match = np.abs(first).sum(axis=1) / math.sqrt(size)  # of a vector and its own code
                spread = np.sqrt(np.maximum(1 - match**2, 0) / max(size - 1, 1)) / match
                step = np.abs(first).max(axis=1) / 127
                meets = np.packbits((turned[:, : signs * runs] > 0).reshape(len(rows), runs, signs), axis=2, bitorder="little")
                whole = np.zeros((len(rows), runs, 8), np.uint8)
                whole[:, :, : meets.shape[2]] = meets
                place = mix(np.arange(runs, dtype=np.uint64) + np.uint64(size << 16))
                meets = mix(mix(whole.view(np.uint64)[:, :, 0] + place) ^ kind[rows].view(np.uint64)[:, None]).view(np.int64)
                offsets = pa.array(np.arange(0, meets.size + 1, runs, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        node.take(pa.array(rows)),
                        pa.array([x.tobytes() for x in np.packbits(first > 0, axis=1)], pa.binary()),
                        pa.array([x.tobytes() for x in np.rint(first / step[:, None]).astype(np.int8)], pa.binary()),
                        pa.array(1 / (match * math.sqrt(size))),
                        pa.array(spread),
                        pa.array(step),
                        pa.ListArray.from_arrays(offsets, pa.array(meets.ravel())),
                    ],
                    CODED_NAMES,
                )

    return run


CODED = "node long, code binary, steps binary, factor double, spread double, step double, meets array<long>"
CODED_NAMES = [x.split()[0] for x in CODED.split(", ")]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, also very large and very small ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _likely(threshold: float):
    """Edges between members of a part whose cosine may reach the threshold."""
    apart = CONFIDENCE * math.sqrt(1 - threshold**2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            part, side, node, factor, spread, step = (table.column(x).to_numpy() for x in ("part", "side", "node", "factor", "spread", "step"))
            code, steps = (table.column(x).to_pylist() for x in ("code", "steps"))
            # Vectors of different lengths don't meet, but may share a batch.
            size = np.array([len(x) for x in steps])
            wide = int(size.max())
            signs, turned = np.zeros((len(part), wide), np.float32), np.zeros((len(part), wide), np.float32)
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                bits = np.frombuffer(b"".join(code[i] for i in rows), np.uint8).reshape(len(rows), -1)
                signs[rows, :n] = np.unpackbits(bits, axis=1, count=int(n)) * np.float32(2) - 1
                turned[rows, :n] = np.frombuffer(b"".join(steps[i] for i in rows), np.int8).reshape(len(rows), -1)
            found = [(np.zeros(0, int), np.zeros(0, int))]
            for left, right in pairs(part, side):
                estimate = np.einsum("ij,ij->i", signs[left], turned[right]) * step[right] * factor[left]
                rounding = step[right] / 2 * size[left] * factor[left]
                near = estimate + apart * spread[left] + rounding >= threshold
                found.append((left[near], right[near]))
            root = roots(len(part), *(np.concatenate(x) for x in zip(*found)))
            linked = np.flatnonzero(root != np.arange(len(part)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return run


def _exact(threshold: float):
    """For members of a part: the vectors that they are linked to, copies counted,
    and the smallest member connected to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            part, side, node, copies = (table.column(x).to_numpy() for x in ("part", "side", "node", "copies"))
            # Connected vectors have the same length.  In rows of the longest one, zeros change no product.
            lists = table.column("vector").combine_chunks()
            size = pa.compute.list_value_length(lists).to_numpy()
            vectors = np.zeros((len(part), int(size.max())))
            vectors[np.arange(vectors.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
            vectors = _unit(vectors)
            links, found = np.zeros(len(part)), [(np.zeros(0, int), np.zeros(0, int))]
            for left, right in pairs(part, side):
                near = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= threshold
                left, right = left[near], right[near]
                links += np.bincount(left, copies[right], len(part)) + np.bincount(right, copies[left], len(part))
                found.append((left, right))
            root = roots(len(part), *(np.concatenate(x) for x in zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links.astype(np.int64)), pa.array(node[root])], ["node", "links", "root"])

    return run


def _compared(groups: DataFrame, columns: list[str], compare, schema: str) -> DataFrame:
    """Run ``compare`` over whole parts of the groups."""
    parted = blocks(groups, BLOCK).select("part", "side", "node", *columns)
    return parted.repartition("part").sortWithinPartitions("part").mapInArrow(compare, schema)


def vector_links(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link the rows of ``vectors`` that have the same label and a cosine of
    ``threshold`` or more.

    One row for each row of ``vectors``: the id column; ``n_links``, the number of
    other rows that it is linked to; ``component_id``, the smallest id among all rows
    connected to it by links, itself included; and ``kept``, whether that is its own.
    No link is below the threshold.  One at the threshold is found with probability
    ``recall`` at least, and closer ones more surely.

    Rows link to nothing if their label is null, or if their vector is null, empty,
    all zeros or holds null or non-finite components.  Vectors of different lengths
    are not linked.  Rows may repeat and then link to each other; a null id is
    smaller than none; further columns are ignored.  An empty table gives none.
    """
    own = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    own = own.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    nodes = own.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.first(F.xxhash64("label")).alias("kind"), F.first("vector").alias("vector")
    )
    nodes = materialize(nodes, "vectors")

    # With more vectors, longer runs of signs keep those that meet by chance few.
    signs = min(max(math.ceil(math.log2(nodes.count() + 1)), 8), 62)
    coded = nodes.select("node", "kind", "vector").mapInArrow(_codes(signs, runs_needed(threshold, signs, recall)), CODED)
    coded = materialize(coded, "binary-codes")
    meets = coded.select("node", F.explode("meets").alias("grp"))
    shared = meets.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    met = meets.join(shared, "grp").join(coded.drop("meets"), "node")
    likely = _compared(met, ["code", "steps", "factor", "spread", "step"], _likely(threshold), "a long, b long")

    near = connected_components(likely).withColumnRenamed("root", "grp")
    sizes = near.groupBy("grp").agg(F.count("*").alias("size"))
    again = near.join(sizes, "grp").join(nodes.select("node", "copies", "vector"), "node")
    exact = materialize(_compared(again, ["copies", "vector"], _exact(threshold), "node long, links long, root long"), "vector-links")

    classes = connected_components(exact.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "copies", "least").join(links, "node", "left").join(classes, "node", "left")
    linked = linked.select("node", "least", F.coalesce("root", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    linked = materialize(linked.where("links > 0"), "vector-links")
    first = linked.groupBy("root").agg(F.min("least").alias("component"))
    known = linked.join(first, "root").select("node", "links", "component")
    return own.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.col("component").isNull()).alias("kept"),
    )
