"""Packing documents into training sequences along a space-filling curve.

Token counts of a document are projected at random to a few dimensions; equal
and similar documents get nearby points.  Documents are ordered by the Hilbert
index of their point, and the ordered stream of tokens is cut into sequences of
fixed length, so neighbours along the curve share sequences and only the very
last sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.ordering import with_position
from salestats.llm.tables import documents
from salestats.llm.tokens import default_vocabulary, encoder
from salestats.session import stored

DIMENSIONS, BITS = 3, 10
#: Low bits of the order key that spread documents with the same point.
TIE_BITS = 32


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of whole-number points (rows), ``bits`` per dimension."""
    x = points.astype(np.int64).copy()
    dimensions = x.shape[1]
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the rotations and reflections of each level
        low = level - 1
        for i in range(dimensions):
            flip = (x[:, i] & level) > 0
            swap = np.where(flip, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(flip, low, swap)
            x[:, i] ^= swap
        level >>= 1
    for i in range(1, dimensions):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    level = top
    while level > 1:
        turn ^= np.where((x[:, -1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= turn[:, None]
    index = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            index = (index << 1) | ((x[:, i] >> bit) & 1)
    return index


def curve_positions(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Hilbert index of each document's hashed token counts, projected at random.

    Every document needs at least one token.
    """
    sizes = np.array([len(ids) for ids in documents])
    sums = np.add.reduceat(directions[np.concatenate(documents) % len(directions)], np.cumsum(sizes) - sizes)
    spread = np.tanh(sums / np.sqrt(sizes)[:, None] / 3)
    return hilbert_index(np.clip((spread + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def _tokenized(vocabulary: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        directions = np.random.default_rng(11).standard_normal((1 << 12, DIMENSIONS))
        end = np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.concatenate([x, end]) for x in encode(part["text"].cast(pa.binary()).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(curve_positions(ids, directions)),
                     pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     pa.array([(x.astype("<u2") if x.max() < 65536 else x).tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "curve", "doc_tokens", "crc", "ids"])
    return run


PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def _cut(length: int) -> Callable:
    """Cut each document where its sequences end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for row, (place, count, data) in enumerate(zip(*(
                        part[c].to_pylist() for c in ("place", "doc_tokens", "ids")))):
                    ids = np.frombuffer(data, "<u2" if len(data) == 2 * count else "<u4").astype("<u4")
                    start = 0
                    while start < count:
                        offset = (place + start) % length
                        size = min(length - offset, count - start)
                        piece = ids[start:start + size].tobytes()
                        rows.append((row, start, size, zlib.crc32(piece), count, (place + start) // length, offset, piece))
                        start += size
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(columns[0])), *(pa.array(c, pa.int64()) for c in columns[1:7]),
                     pa.array(columns[7], pa.binary())],
                    names=["doc_id", *(p.split()[0] for p in PIECES.split(", "))])
    return run


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens without gaps.

    Each document is its token ids and ``end_id``; a null text is only that id.
    Returns doc_id, start (tokens of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset (in the sequence) and the ids as
    little-endian 32-bit numbers.  Only the last sequence can be shorter.
    Repeated rows and rows without doc_id are packed like any other; other
    columns are ignored.  Documents are tokenized once and stored; positions
    come from their narrow columns.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = stored(docs.select("doc_id", "text").mapInArrow(
        _tokenized(vocabulary or default_vocabulary(), end_id),
        f"doc_id {id_type}, curve long, doc_tokens long, crc long, ids binary"), "tokens")
    keyed = tokens.withColumn("order_key", F.expr(
        f"shiftleft(curve, {TIE_BITS}) + pmod(xxhash64(doc_id), {1 << TIE_BITS}L)"))
    narrow = keyed.select("order_key", "doc_id", "crc", "doc_tokens")
    placed, _ = with_position(narrow, "order_key", ["doc_id", "crc", "doc_tokens"], F.col("doc_tokens"), "place")
    return _with_ids(keyed, placed).mapInArrow(_cut(length), f"doc_id {id_type}, {PIECES}")


def _with_ids(tokens: DataFrame, placed: DataFrame) -> DataFrame:
    """Join positions to token ids; documents equal in all their keys share the places in any order."""
    same = ["order_key", "doc_id", "crc", "doc_tokens"]
    places = placed.groupBy(*(F.col(c).alias(f"_{c}") for c in same)).agg(F.sort_array(F.collect_list("place")).alias("places"))
    matches = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "doc_id" else F.col(c) == F.col(f"_{c}")
                            for c in same))
    if placed.groupBy(*same).count().where("count > 1").limit(1).count():
        tokens = tokens.dropDuplicates(same)
    return tokens.join(places, matches).select("doc_id", "doc_tokens", "ids", F.explode("places").alias("place"))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_sequences(documents(spark, base_dir)).drop("ids")


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the given documents with their ids, ready for training."""
    return packed_sequences(docs)
