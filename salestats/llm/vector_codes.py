"""Vectors compressed to one byte-sized code for each of their parts.

A vector's components become whole numbers and are cut into equal parts.  Each
part position has a codebook of a few entries, and a part's code is the number
of its nearest entry.  The codebooks are fitted to all vectors: metric trees
over blocks of vectors are built once and stored, and each round walks down the
trees and adds up whole balls instead of single parts.  Only the codebooks and
their sums, whose size the parameters fix, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.group_totals import with_group_total
from salestats.llm.metric_tree import MetricTree, build_tree, nearest_entries
from salestats.session import stored
from salestats.sources.tables import read_table

#: Vectors under one set of trees.
BLOCK_VECTORS = 4096
#: Components become floor(SCALE * x).
SCALE = 256
#: How the trees of a block are stored.
TREES = pa.list_(pa.struct([("rows", pa.binary()), ("balls", pa.binary())]))


def _packed(tree: MetricTree) -> dict[str, bytes]:
    numbers = np.column_stack([*tree[1:5], tree.sums, tree.radius])
    return {"rows": tree.order.astype(np.int32).tobytes(), "balls": numbers.astype(np.float64).tobytes()}


def _unpacked(tree: dict[str, bytes], width: int) -> MetricTree:
    balls = np.frombuffer(tree["balls"], np.float64).reshape(-1, width + 5)
    whole = balls[:, :-1].astype(np.int64)
    return MetricTree(np.frombuffer(tree["rows"], np.int32), *whole[:, :4].T, whole[:, 4:], balls[:, -1])


def _blocks(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per block: keys and labels as lists, the whole numbers, and a tree for each part position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                ends = pa.array([0, len(block)], pa.int32())
                flat = block["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                whole = np.floor(SCALE * flat).astype(np.int64).reshape(len(block), -1)
                trees = [_packed(build_tree(part)) for part in np.split(whole, parts, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, block["key"]), pa.ListArray.from_arrays(ends, block["label"]),
                     pa.array([whole.astype(np.int32).tobytes()]), pa.array([trees], TREES)],
                    names=["keys", "labels", "numbers", "trees"])
    return run


def _block_parts(batch: pa.RecordBatch, row: int, parts: int) -> Iterator[tuple[MetricTree, np.ndarray]]:
    """The tree and the points of each part position of a block."""
    whole = np.frombuffer(batch["numbers"][row].as_buffer(), np.int32).astype(np.int64)
    points = np.split(whole.reshape(len(batch["keys"][row]), -1), parts, 1)
    for tree, part in zip(batch["trees"][row].as_py(), points):
        yield _unpacked(tree, part.shape[1]), part


def _part_sums(codebooks: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and numbers of the parts nearest to each entry, one row per part position and entry of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = codebooks.value
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for k, (tree, points) in enumerate(_block_parts(batch, row, len(books))):
                    more, number = nearest_entries(tree, points, books[k])
                    sums[k] += more
                    counts[k] += number
        part, entry, component = np.nonzero(np.broadcast_to(counts[:, :, None], sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (part, entry, component, counts[part, entry], sums[part, entry, component])],
            names=["part", "entry", "component", "parts", "total"])
    return run


def _codes(codebooks: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector of a block with its codes and error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = codebooks.value
        for batch in batches:
            for row in range(len(batch)):
                keys, labels = batch["keys"][row].values, batch["labels"][row].values
                codes, error = np.empty((len(keys), len(books)), np.int64), np.zeros(len(keys), np.int64)
                for k, (tree, points) in enumerate(_block_parts(batch, row, len(books))):
                    nearest_entries(tree, points, books[k], codes[:, k])
                    error += ((points - books[k][codes[:, k]]) ** 2).sum(1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, len(books)), pa.int32()),
                                                 pa.array(codes.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([keys, labels, lists, pa.array(error)],
                                                 names=["key", "label", "codes", "error"])
    return run


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Columns key, label, codes (one per part) and error, and the codebooks (part, entry, component).

    Each codebook starts from the vectors with the smallest keys (null keys
    last, ties by the vector) and is refitted ``rounds`` times: an entry becomes
    the componentwise floor of the mean of its parts, an unused one stays.
    error is the squared distance of a vector's whole numbers to its entries.

    A row is left out if its vector is null or empty, holds a null or a number
    that is not finite, or is not as long as that of the smallest key.
    Repeated rows stay.  That length must be a multiple of ``parts``, and
    components must lie within a million of zero.  A table without usable
    vectors gives no rows and empty codebooks.
    """
    usable = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label")).where(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    start = [r["vector"] for r in usable.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()]
    length = len(start[0]) if start else 0
    if length % parts:
        raise ValueError(f"vectors of {length} numbers cannot be cut into {parts} equal parts")
    whole = np.floor(SCALE * np.array([v for v in start if len(v) == length])).astype(np.int64)
    codebooks = np.stack(np.split(whole.reshape(-1, length), parts, 1)) if start else np.zeros((parts, 0, 0), np.int64)

    spark, types = vectors.sparkSession, {f.name: f.dataType.simpleString() for f in usable.schema}
    blocks = stored(usable.where(F.size("vector") == length).mapInArrow(
        _blocks(parts), f"keys array<{types['key']}>, labels array<{types['label']}>, numbers binary, "
                        "trees array<struct<rows binary, balls binary>>"), "vector-trees")
    for _ in range(rounds):
        sums = blocks.select("keys", "numbers", "trees").mapInArrow(
            _part_sums(spark.sparkContext.broadcast(codebooks)),
            "part long, entry long, component long, parts long, total long")
        codebooks = codebooks.copy()
        for r in sums.groupBy("part", "entry", "component").agg(F.sum("parts"), F.sum("total")).collect():
            codebooks[r[0], r[1], r[2]] = r[4] // r[3]
    codes = blocks.mapInArrow(_codes(spark.sparkContext.broadcast(codebooks)),
                              f"key {types['key']}, label {types['label']}, codes array<int>, error long")
    return codes, codebooks


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compress the ``embeddings`` table: code as two hex digits per part, with the error of equal labels together."""
    codes, codebooks = compress_vectors(read_table(spark, base_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = stored(codes.select(
        F.col("key").alias("vec_id"), "label", "error",
        F.expr("array_join(transform(codes, c -> lpad(lower(hex(c)), 2, '0')), '')").alias("code")), "vector-codes")
    return with_group_total(rows, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
