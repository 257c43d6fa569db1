"""Binary token files in patched frame-of-reference blocks.

A file holds the ids of neighbouring documents, in blocks of ``BLOCK_IDS``.  A
block stores its minimum, every id's distance to it packed at one bit width,
and the distances that need more bits as exceptions.  The file ends with the
documents' ids and lengths, the byte position of each block, and the size of
these lists, so a reader can begin at any block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestats.llm.tables import documents
from salestats.llm.tokens import default_vocabulary, encoder
from salestats.session import scratch_path, stored

BLOCK_IDS = 1 << 14
#: Shares of a block's ids that the packed width may have to hold.
PERCENTILES = (75, 90, 95, 99, 100)
_BLOCK = struct.Struct("<IIBI")   # ids, minimum, bit width, exceptions
_FOOTER = struct.Struct("<QQ8s")  # documents, blocks, magic
MAGIC = b"PFORTOK1"
#: Stands for a missing doc_id in the document list.
NO_ID = -(2 ** 63)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids, at the percentile's width that makes it smallest."""
    low = int(ids.min())
    distance = (ids - np.uint32(low)).astype("<u4")
    widths = {int(x).bit_length() for x in np.percentile(distance, PERCENTILES, method="higher")}
    width = min(widths, key=lambda w: len(ids) * w / 8 + 8 * np.count_nonzero(distance >> np.uint64(w)))
    over = np.flatnonzero(distance >> np.uint64(width)).astype("<u4")
    bits = np.unpackbits(distance.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join([_BLOCK.pack(len(ids), low, width, len(over)), np.packbits(bits, bitorder="little").tobytes(),
                     over.tobytes(), distance[over].tobytes()])


def unpack_block(data: bytes) -> np.ndarray:
    count, low, width, exceptions = _BLOCK.unpack_from(data)
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, _BLOCK.size)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at = np.frombuffer(data, "<u4", exceptions, _BLOCK.size + size)
    ids[at] = np.frombuffer(data, "<u4", exceptions, _BLOCK.size + size + 4 * exceptions)
    return ids + np.uint32(low)


class TokenFileWriter:
    """Writes one file from documents that arrive one after another."""

    def __init__(self, stream):
        self.stream, self.position = stream, 0
        self.pending, self.waiting = [], 0
        self.blocks, self.doc_ids, self.lengths = [], [], []

    def _flush(self, least: int) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self.pending])
        while len(ids) >= least and len(ids):
            block = pack_block(ids[:BLOCK_IDS])
            self.stream.write(block)
            self.blocks.append(self.position)
            self.position += len(block)
            ids = ids[BLOCK_IDS:]
        self.pending, self.waiting = [ids], len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids))
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= 16 * BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def close(self) -> None:
        self._flush(1)
        for values in (self.doc_ids, self.lengths, [*self.blocks, self.position]):
            self.stream.write(np.array(values, "<i8").tobytes())
        self.stream.write(_FOOTER.pack(len(self.doc_ids), len(self.blocks), MAGIC))
        self.stream.close()


def read_token_file(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a file (id and token ids), reading one block after another."""
    size = source.size()
    docs, blocks, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    lists = np.frombuffer(source.read_at(8 * (2 * docs + blocks + 1), size - _FOOTER.size - 8 * (2 * docs + blocks + 1)), "<i8")
    starts, block, rest = lists[2 * docs:], 0, np.empty(0, np.uint32)
    for doc_id, length in zip(lists[:docs].tolist(), lists[docs:2 * docs].tolist()):
        parts, missing = [rest], length - len(rest)
        while missing > 0:
            parts.append(unpack_block(source.read_at(int(starts[block + 1] - starts[block]), int(starts[block]))))
            missing -= len(parts[-1])
            block += 1
        ids = np.concatenate(parts) if len(parts) > 1 else rest
        rest = ids[length:]
        yield None if doc_id == NO_ID else doc_id, ids[:length]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts into files of ascending doc_id, each document closed by ``end_id``.

    Returns one row per file: part (its place in the order), file, n_docs and
    n_tokens.  Executors write to ``folder``, which must be shared; a task that
    runs again replaces its own file by an equal one.  A null text is only
    ``end_id``; rows without doc_id come first; repeated rows stay.
    """
    vocabulary = vocabulary or default_vocabulary()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode, end = TaskContext.get(), encoder(vocabulary).encode, np.array([end_id], np.uint32)
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        name, writer = f"{root}/part-{task.partitionId():06d}.tokens", None
        attempt = f"{name}.{task.taskAttemptId()}"
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                writer = writer or TokenFileWriter(system.open_output_stream(attempt))
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].cast(pa.binary()).to_pylist())):
                    writer.add(doc_id, np.concatenate([ids, end]))
        if writer:
            writer.close()
            system.move(attempt, name)
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "n_docs": [len(writer.lengths)],
                                              "n_tokens": [int(sum(writer.lengths))]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids before it over all files), n_tokens, ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows, size = [], 0
                with system.open_input_file(name) as source:
                    for doc_id, ids in read_token_file(source):
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size > 1 << 20:
                            yield _documents_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _documents_batch(rows)

    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return listed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _documents_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows)
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files and return what the files hold."""
    folder = scratch_path(spark, "token-files")
    found = read_token_files(write_token_files(documents(spark, base_dir), folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
