"""Comparing the members of groups pair by pair, however large a group is.

Large groups are dealt out to parts of a bounded size.  Tasks read whole parts,
sorted, and compare many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal the members (``node``) of groups (``grp``, of ``size``) out to parts: one
    part for a group of up to two blocks, else one for every two blocks.  Two members
    are compared where ``side`` differs or is -1."""
    count = F.when(F.col("size") > 2 * block, F.ceil(F.col("size") / block)).otherwise(1).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        members.withColumn("blocks", count)
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .select("*", other)
        .withColumn("part", F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))
        .drop("blocks", "own", "other", "size")
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut so that no group is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column(0).to_numpy()
        if len(part) == 0:
            continue
        cut = int(np.searchsorted(part != part[-1], False)) if part[0] == part[-1] else int(np.flatnonzero(part != part[-1])[-1]) + 1
        if cut or (held and held[-1].column(0)[-1].as_py() != part[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pairs(part: np.ndarray, side: np.ndarray, most: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all pairs to compare within sorted parts, ``most`` at a time."""
    at, step = np.arange(len(part)), 0
    while True:
        step += 1
        at = at[at + step < len(part)]
        at = at[part[at] == part[at + step]]
        if len(at) == 0:
            return
        for some in np.array_split(at, len(at) // most + 1):
            some = some[(side[some] == -1) | (side[some] != side[some + step])]
            yield some, some + step


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` members' component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
