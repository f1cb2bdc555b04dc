r"""Token ids in binary files of fixed-width packed blocks.

A file is a run of blocks and a closing index, each followed by one newline byte. All
numbers are little-endian. A block holds whole documents::

    IDB1 | bits u32 | documents u64 | ids u64
    doc_id i64 x documents      (the smallest i64 stands for a null)
    ids of each document u64 x documents
    ids, ``bits`` bits each, lowest bit first, padded to a whole byte

``bits`` is the least that holds every id of the vocabulary, so id ``i`` of a block
starts at bit ``i * bits`` and any range unpacks with a few numpy calls. The index is
``IDX1 | blocks u64``, then offset, first id and ids (u64 each) of every block, then the
index's own offset (u64): readers start at the end of the file and jump to a block.

Spark writes and commits the files, so they can lie on any file system that it reaches,
and a task that is lost is written again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.tokenizer_files import byte_level, read_model
from streamledger.llm.workers import share

BLOCK_IDS = 1 << 20
HEAD = struct.Struct("<4sIQQ")
NO_ID = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids as ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.astype("<u4").view("u1").reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(raw: bytes | memoryview, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of packed bytes, read from their own bytes only."""
    if bits in (8, 16, 32):
        return np.frombuffer(raw, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first = start * bits
    part = np.frombuffer(raw, "u1", (first % 8 + count * bits + 7) // 8, first // 8)
    planes = np.unpackbits(part, bitorder="little")[first % 8 :][: count * bits].reshape(-1, bits)
    wide = np.zeros((count, 32), "u1")
    wide[:, :bits] = planes
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def block(doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """One block of whole documents."""
    head = HEAD.pack(b"IDB1", bits, len(ids), sum(map(len, ids)))
    names = np.array([NO_ID if x is None else x for x in doc_ids], "<i8").tobytes()
    return b"".join([head, names, np.array([len(x) for x in ids], "<u8").tobytes(), pack(np.concatenate(ids), bits)])


def index(blocks: list[tuple[int, int, int]], offset: int) -> bytes:
    """The closing index of a file."""
    return struct.pack("<4sQ", b"IDX1", len(blocks)) + np.array(blocks, "<u8").tobytes() + struct.pack("<Q", offset)


def read_index(content: bytes) -> np.ndarray:
    """Offset, first id and number of ids of each block of a file; none for an empty file."""
    if not content:
        return np.zeros((0, 3), "<u8")
    at = struct.unpack_from("<Q", content, len(content) - 9)[0]
    count = struct.unpack_from("<4sQ", content, at)[1]
    return np.frombuffer(content, "<u8", 3 * count, at + 12).reshape(-1, 3)


def read_block(content: bytes, offset: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """``doc_id`` and ids of each document of the block at ``offset``."""
    _, bits, documents, _ = HEAD.unpack_from(content, offset)
    at = offset + HEAD.size
    names = np.frombuffer(content, "<i8", documents, at).tolist()
    counts = np.frombuffer(content, "<u8", documents, at + 8 * documents).tolist()
    body, start = memoryview(content)[at + 16 * documents :], 0
    for name, count in zip(names, counts):
        yield None if name == NO_ID else name, unpack(body, bits, start, count)
        start += count


def read_ids(content: bytes, start: int, count: int) -> np.ndarray:
    """Any range of a file's ids, from the blocks that hold it."""
    found = [np.zeros(0, "<u4")]
    for offset, first, size in read_index(content).tolist():
        a, b = max(start, first), min(start + count, first + size)
        if a < b:
            _, bits, documents, _ = HEAD.unpack_from(content, offset)
            body = memoryview(content)[offset + HEAD.size + 16 * documents :]
            found.append(unpack(body, bits, a - first, b - a))
    return np.concatenate(found)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int = 0) -> None:
    """Encode every whole text, close it with ``end_id`` and write files in ascending ``doc_id`` order.

    Null texts count as empty; null ids come first; rows that share an id lie next to
    each other. The rows are dealt out by ranges of ``doc_id``, so file order is id order.
    """
    model = share(docs.sparkSession, read_model(tokenizer_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_level(model.value)
        bits = max(1, int(table.vocabulary - 1).bit_length())
        end = np.array([end_id], "<u4")
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        held = offset = first = 0
        blocks: list[tuple[int, int, int]] = []

        def close() -> pa.RecordBatch:
            nonlocal held, offset, first
            raw = block(names, ids, bits)
            blocks.append((offset, first, held))
            offset, first, held = offset + len(raw) + 1, first + held, 0
            names.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([raw], pa.binary())], ["value"])

        for batch in batches:
            own, texts = batch.column(0).to_pylist(), [x or "" for x in batch.column(1).to_pylist()]
            for name, raw in zip(own, table.ids(texts)):
                names.append(name)
                ids.append(np.concatenate([np.frombuffer(raw, table.dtype).astype("<u4"), end]))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield close()
        if ids:
            yield close()
        if blocks:
            yield pa.RecordBatch.from_arrays([pa.array([index(blocks, offset)], pa.binary())], ["value"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer puts a column's bytes into the file as they are.
    rows.mapInArrow(encoded, "value binary").select(F.col("value").cast("string")).write.text(out_dir)


def read_token_files(spark, folder: str) -> DataFrame:
    """One row per document of a folder's files: place, number of ids, and the CRC-32 of its 32-bit ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw, first = content.as_py(), 0
                rows = []
                for offset, _, _ in read_index(raw).tolist():
                    for name, ids in read_block(raw, offset):
                        rows.append((path, name, first, len(ids), zlib.crc32(ids.tobytes())))
                        first += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) if i != 1 else pa.array(x, pa.int64()) for i, x in enumerate(zip(*rows))], ["file", "doc_id", "first", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(documents, "file string, doc_id long, first long, n_tokens long, ids_crc32 long")


def token_file_report(docs: DataFrame, tokenizer_path: str, out_dir: str) -> DataFrame:
    """Write the files, read them back, and place every document in the order of all ids.

    The start of a file is the sum over the files before it: a window over one row per file.
    """
    write_token_files(docs, tokenizer_path, out_dir)
    rows = read_token_files(docs.sparkSession, out_dir).checkpoint()
    files = rows.groupBy("file").agg(F.min("doc_id").alias("lowest"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy(F.col("lowest").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )
