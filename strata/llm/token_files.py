"""Token ids in compact binary files, and reading them back.

Ids are stored in blocks of BLOCK values (patched frame of reference): each
block keeps its minimum, the differences from it packed at a width that fits
most of them, and a list of exceptions for the rest.  The starts of the blocks
stand at the end of the file, so a document is read without its predecessors.

    file   = blocks, starts of blocks (uint64 each), values (uint64), blocks (uint64), MAGIC
    block  = minimum (uint32), width (uint32), exceptions (uint32),
             packed values (16 * width uint64 words), places (uint16 each), values (uint32 each)

All numbers are little-endian.  Group ``g`` of 64 values fills ``width`` words of
64 bits from the lowest bit on.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.bpe import encoder, library_encoder
from strata.llm.words import slices

MAGIC = b"TOKPFOR1"
BLOCK = 1024
#: Share of a block's values that its width must fit.
FITTING = 0.97
#: Values that are packed or read at a time.
CHUNK = 1 << 20


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values under 2**width as rows of 16 * width words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.ascontiguousarray(words.reshape(-1, width).T) if width else None
    lanes = np.zeros((64, words.shape[0] * BLOCK // 64), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        lanes[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= columns[word + 1] << np.uint64(64 - shift)
    return (lanes.T & np.uint64((1 << width) - 1)).reshape(-1, BLOCK).astype(np.uint32)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ids; the last is filled up with its last value."""
    rows = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    low = rows.min(axis=1)
    over = rows - low[:, None]
    common = np.sort(over, axis=1)[:, int(FITTING * BLOCK) - 1]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(int)
    blocks = [b""] * len(rows)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        high = over[own] >> np.uint32(width) > 0 if width < 32 else np.zeros((len(own), BLOCK), bool)
        packed = _pack(np.where(high, 0, over[own]), width) if width else np.zeros((len(own), 0), np.uint64)
        for i, block in enumerate(own):
            places = np.flatnonzero(high[i])
            head = np.array([low[block], width, len(places)], "<u4")
            blocks[block] = b"".join(x.tobytes() for x in (head, packed[i], places.astype("<u2"), over[block][places].astype("<u4")))
    return blocks


class TokenFile:
    """Random access to the values of one file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        size = file.size()
        tail = file.read_at(24, size - 24)
        if tail[16:] != MAGIC:
            raise ValueError("not a file of token ids")
        self.length, blocks = map(int, np.frombuffer(tail[:16], "<u8"))
        self.starts = np.append(np.frombuffer(file.read_at(8 * blocks, size - 24 - 8 * blocks), "<u8").astype(np.int64), size - 24 - 8 * blocks)

    def read(self, start: int, count: int) -> np.ndarray:
        if count == 0:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (start + count - 1) // BLOCK + 1
        at = self.starts[first : last + 1]
        data = np.frombuffer(self.file.read_at(int(at[-1] - at[0]), int(at[0])), np.uint8)
        parts = [data[a:b] for a, b in zip(at[:-1] - at[0], at[1:] - at[0])]
        heads = np.stack([x[:12] for x in parts]).view("<u4").astype(np.int64)
        values = np.zeros((len(parts), BLOCK), np.uint32)
        for width in np.unique(heads[:, 1]):
            own = np.flatnonzero(heads[:, 1] == width)
            values[own] = _unpack(np.stack([parts[i][12 : 12 + 128 * width] for i in own]).view("<u8"), int(width))
        for i in np.flatnonzero(heads[:, 2]):
            rest, n = parts[i][12 + 128 * heads[i, 1] :], heads[i, 2]
            values[i, rest[: 2 * n].view("<u2")] = rest[2 * n :].copy().view("<u4")
        values += heads[:, :1].astype(np.uint32)
        return values.ravel()[start - first * BLOCK :][:count]


def _write(folder: str, tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
        out, starts, held, kept, at, total = None, [], [], 0, 0, 0

        def flush(last: bool) -> None:
            nonlocal held, kept, at
            ids = np.concatenate(held)
            cut = len(ids) if last else len(ids) - len(ids) % BLOCK
            for block in pack_blocks(ids[:cut]) if cut else []:
                starts.append(at)
                out.write(block)
                at += len(block)
            held, kept = [ids[cut:]], len(ids) - cut

        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}")
            for low, high in slices(batch.column(1), 4 << 20):
                sizes = []
                for ids in encoder(library_encoder, tokenizer.value)(batch.column(1).slice(low, high - low)):
                    held += [np.frombuffer(ids, np.uint32), np.array([end_id], np.uint32)]
                    sizes.append(len(ids) // 4 + 1)
                kept += sum(sizes)
                if kept >= CHUNK:
                    flush(False)
                firsts = total + np.cumsum([0, *sizes[:-1]])
                total += sum(sizes)
                n = high - low
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, n), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64())],
                    ["doc_id", "part", "file", "first", "n_tokens"],
                )
        if out:
            flush(True)
            out.write(np.array(starts, "<u8").tobytes() + np.array([total, len(starts)], "<u8").tobytes() + MAGIC)
            out.close()

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with the tokenizers library, end each with ``end_id``, and
    write the ids under ``folder`` in ascending order of the documents' ids.

    Returns the index, stored as a table in ``folder``/index: one row for each
    row of ``docs`` with ``doc_id``, ``part`` and ``file`` (files follow each other
    by part), the ``first`` of its values in the file and ``n_tokens``.  Null ids
    come first; rows of one id are ordered by a hash of their texts.  A null or
    empty text has the end id alone.  Further columns are ignored; an empty
    table gives no files.

    ``folder`` must be new, and a URI or path that all executors share.  A task
    that is run again writes a new file, and the index names only files of
    tasks that succeeded.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    fields = [("part", T.IntegerType()), ("file", T.StringType()), ("first", T.LongType()), ("n_tokens", T.LongType())]
    schema = T.StructType([own.schema["doc_id"], *(T.StructField(*x) for x in fields)])
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    written = own.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_write(folder, spark.sparkContext.broadcast(tokenizer), end_id), schema)
    written.write.parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def _checksums(folder: str):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        store, path = fs.FileSystem.from_uri(folder)
        sizes, sums = table["n_tokens"].to_numpy(), []
        with store.open_input_file(f"{path}/{table['file'][0].as_py()}") as opened:
            file, at = TokenFile(opened), table["first"].to_numpy()
            low = 0
            while low < len(sizes):
                high = max(low + 1, int(np.searchsorted(at, at[low] + CHUNK)))
                ids = file.read(int(at[low]), int(sizes[low:high].sum())).astype("<u4")
                sums += [zlib.crc32(x.tobytes()) for x in np.split(ids, np.cumsum(sizes[low : high - 1]))] if high - low > 1 else [zlib.crc32(ids.tobytes())]
                low = high
        return table.select(["doc_id", "part", "first", "n_tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    return run


def read_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back from its file: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` of the ids as
    little-endian 32-bit integers."""
    fields = [index.schema[x] for x in ("doc_id", "part", "first", "n_tokens")]
    read = index.groupBy("file").applyInArrow(_checksums(folder), T.StructType([*fields, T.StructField("ids_crc32", T.LongType())]))
    # One row for each file: a running total over them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    files = files.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return read.join(files, "part").select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
