"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Shingles are put into one order, rare ones first.  Two sets that are similar
enough share a shingle among their first ones, their prefixes.

* Documents with the same set become one row, so copies cost no more.
* Sets with the same prefix and size form a group, which is looked up once.
* Groups that share a prefix shingle are candidates.  Their members stay
  candidates only if sizes and bitmaps allow the similarity: each differing
  shingle changes at most one bit.  Small outlines of the bitmaps are compared
  first, whole ones for what is left.  What stays forms small clusters.
* Members of a cluster are compared in blocks of bounded size by matrix
  products, which return one row per member instead of a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.batches import byte_slices
from salestats.llm.components import connected_components
from salestats.llm.tables import documents
from salestats.llm.words import hash_words, mixed, shingle_sets
from salestats.session import stored

#: Counters that all shingles share by their hash.  The fuller its counter, the later a shingle comes in the order, so
#: that few documents are looked up by common ones; the result does not depend on the order.
COUNTERS = 1 << 17
#: Fewest bits that tell whether an odd number of a set's shingles fall on them; larger sets have a bit per shingle or more.
PARITY_BITS = 1024
#: Fewest bits of a set's outline, and how many it has for each bit in which similar sets may differ.  Unrelated sets
#: differ in about half of all bits, so three are enough to tell them apart.
OUTLINE_BITS, OUTLINE_PER_DIFFERENCE = 256, 3
#: Bounds of a block of members that one task compares.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1000, 1_000_000
PRODUCT_COLUMNS = 2048
#: Members whose rows of a block's matrix are worked out at once.
MATRIX_ROWS = 256
#: Text whose sets are made at once.
SLICE_BYTES = 1 << 20
#: Bits of the table that tells which documents may be candidates (4 MB).
MEMBER_BITS = 1 << 25


def _sets(column: pa.Array, width: int) -> list[np.ndarray]:
    return shingle_sets(hash_words(column.cast(pa.binary()).to_pylist()), width)


def fingerprint(shingles: np.ndarray) -> int:
    """64 bits that stand for a whole set together with its size."""
    return int(mixed(shingles + np.uint64(len(shingles))).sum().astype(np.int64))


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Bitmap in which two sets differ by at most as many bits as they differ by shingles.

    Its size is a power of two; one half laid over the other gives the bitmap of half the size.
    """
    bits = max(PARITY_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else PARITY_BITS
    counts = np.bincount((mixed(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def folded(bitmap: bytes, size: int) -> np.ndarray:
    """A bitmap as 64-bit numbers, laid over itself until it has ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


def outline(bitmap: bytes, size: int, percent: int) -> bytes:
    """The bitmap of a set of ``size`` shingles, just large enough to tell unrelated sets from similar ones."""
    differing = 2 * size * (100 - percent) // (100 + percent)
    bits = max(OUTLINE_BITS, 1 << (OUTLINE_PER_DIFFERENCE * differing).bit_length())
    return folded(bitmap, min(bits // 8, len(bitmap))).tobytes()


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) % np.uint64(COUNTERS)).astype(np.int64)


def prefix(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The first shingles of a sorted set, rare ones first; any similar set has one of them in its own prefix.

    ``counts`` tells how full each shingle's counter is.
    """
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.argsort(counts[_counters(shingles)], kind="stable")[:length]]


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """In how many texts the shingles of each counter stand, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.int64)
        for batch in (part for whole in batches for part in byte_slices(whole, "text", SLICE_BYTES)):
            found += np.bincount(_counters(np.concatenate([np.empty(0, np.uint64), *_sets(batch["text"], width)])),
                                 minlength=COUNTERS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["counter", "n"])

    rows = docs.where("text is not null").select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"]] = rows["n"]
    return counts


def _signatures(width: int, percent: int, common: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text", SLICE_BYTES)):
            sets = _sets(batch["text"], width)
            keys = [prefix(s, percent, common.value).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            bitmaps = [parity_bitmap(s) for s in sets]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0] + [len(k) for k in keys]), pa.int32()),
                pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([fingerprint(s) for s in sets], pa.int64()), lists,
                 pa.array(bitmaps, pa.binary()),
                 pa.array([outline(b, len(s), percent) for b, s in zip(bitmaps, sets)], pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "keys", "bitmap", "outline"])
    return run


def possibly_similar(sizes: np.ndarray, bitmaps: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one reachable over pairs that sizes and bitmaps allow to be similar."""
    first, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            at = waiting.pop()
            differing = np.bitwise_count(bitmaps[left] ^ bitmaps[at]).sum(axis=1, dtype=np.int64)
            near = ((100 + percent) * differing <= (100 - percent) * (sizes[left] + sizes[at])) & (
                100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at]))
            first[left[near]] = start
            waiting += left[near].tolist()
            left = left[~near]
    return first


def possible_links(ids: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets that may be similar; bitmaps of similar sets are equally long or one is twice the other."""
    lengths, found = np.array([len(b) for b in bitmaps]), [(ids[:0], ids[:0])]
    for length in np.unique(lengths):
        near = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        first = possibly_similar(sizes[near], np.stack([folded(bitmaps[k], length) for k in near]), percent)
        linked = first != np.arange(len(near))
        found.append((ids[near[linked]], ids[near[first[linked]]]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _possible_links(percent: int) -> Callable:
    """A link from each member of a candidate group to the first it may be similar to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                members = batch["members"][row].values
                ids, sizes = (members.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                a, b = possible_links(ids, sizes, members.field(2).to_pylist(), percent)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix that says which sets reach the similarity, by exact intersection sizes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((len(sets), len(sets)), np.int32)
    for low in range(0, int(shared.sum()), PRODUCT_COLUMNS):
        a, b = np.searchsorted(column, [low, low + PRODUCT_COLUMNS])
        part = np.zeros((len(sets), PRODUCT_COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        for rows in _row_slices(len(sets)):
            common[rows] += (part[rows] @ part.T).astype(np.int32)
    linked = np.eye(len(sets), dtype=bool)
    for rows in _row_slices(len(sets)):
        both = common[rows].astype(np.int64)
        linked[rows] |= 100 * both >= percent * (sizes[rows, None] + sizes - both)
    return linked


def _row_slices(count: int) -> list[slice]:
    return [slice(low, low + MATRIX_ROWS) for low in range(0, count, MATRIX_ROWS)]


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    labels = np.arange(len(linked))
    while True:
        lower = np.concatenate([np.where(linked[rows], labels, len(linked)).min(axis=1) for rows in _row_slices(len(linked))])
        if (lower == labels).all():
            return labels
        labels = lower


def _compare_block(width: int, percent: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        texts = pa.record_batch([pa.array(rows["text"], pa.string(), from_pandas=True)], names=["text"])
        sets = [s for part in byte_slices(texts, "text", SLICE_BYTES) for s in _sets(part["text"], width)]
        same_set = [fingerprint(s) == key for s, key in zip(sets, rows["set_key"])]
        rows = rows[same_set].drop_duplicates(["doc_id", "set_key"])
        sets = [sets[i] for i in rows.index]
        if not len(rows):
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        linked = similar(sets, percent)
        block = rows["block"].to_numpy()
        counted = linked & ((block[:, None] != block[None, :]) | (rows["left"].iloc[0] == rows["right"].iloc[0]))
        ids = rows["doc_id"].to_numpy()
        own = np.diag(counted).astype(int)
        return pd.DataFrame({"a": ids, "b": ids[smallest_reachable(linked)], "links": counted.sum(axis=1) - own})
    return run


def _possible_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Documents whose hashed id is set in a bitmap of the members' ids.

    The bitmap has a fixed size and is broadcast, so most other texts are never
    shuffled; the join that follows removes those that pass by chance.
    """
    def place(column: str) -> Column:
        return F.expr(f"pmod(xxhash64({column}), {MEMBER_BITS}L) + 1")

    bitmaps = members.select(place("node").alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    placed = docs.withColumn("place", place("doc_id"))
    joined = placed.join(F.broadcast(bitmaps), F.bitmap_bucket_number("place") == F.col("bucket"))
    bit = F.expr("cast(conv(hex(substring(bits, cast(bitmap_bit_position(place) div 8 + 1 as int), 1)), 16, 10) as int)")
    return joined.where(bit.bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(place) % 8 as int))")) != 0).select(
        *docs.columns)


def near_duplicate_groups(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Per document its shingle count, near-duplicate component and number of links.

    ``docs`` needs doc_id (whole number) and text; other columns are ignored.
    Words are lower-cased (A-Z) runs without white space.  Two documents are
    linked when 100 * |intersection| >= percent * |union| of their shingle
    sets.  Lower percentages make longer prefixes and so more candidates.
    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and n_links (other distinct sets the document's set links to).

    A document without words, or a null text, is linked with nothing.  Repeated
    rows are returned as often as they come.  A row without a doc_id gets the
    component of documents with the same set, or null.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))
    signed = stored(docs.mapInArrow(_signatures(width, percent, common),
                                    "doc_id long, n_shingles long, set_key long, keys array<long>, bitmap binary, outline binary"),
                    "signatures")
    groups = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"), F.first("bitmap").alias("bitmap"),
        F.first("outline").alias("outline")).withColumn(
        "prefix_id", F.xxhash64("n_shingles", "keys")), "groups")
    prefixes = groups.groupBy("prefix_id").agg(F.count("*").alias("sets"), F.first("keys").alias("keys"))
    entries = prefixes.select("prefix_id", "sets", F.explode("keys").alias("key"))
    # Near copies share many keys: one key is enough for each set of groups.
    shared = entries.groupBy("key").agg(
        F.min("prefix_id").alias("low"), F.sum("sets").alias("n"), F.expr("bit_xor(xxhash64(prefix_id))").alias("ids")).where(
        "n > 1").groupBy("low", "n", "ids").agg(F.min("key").alias("key")).select("key")
    candidates = entries.join(shared, "key").join(groups.select("prefix_id", "first_id", "n_shingles", "outline"), "prefix_id").groupBy(
        "key").agg(F.collect_list(F.struct("first_id", "n_shingles", "outline")).alias("members"))
    links = _possible_links(percent)
    roughly = connected_components(candidates.select("members").mapInArrow(links, "a long, b long"))
    # Few sets are left, so their whole bitmaps can be compared before any text is sent.
    rough = roughly.join(groups.select(F.col("first_id").alias("node"), "n_shingles", "bitmap"), "node").groupBy(
        "component").agg(F.collect_list(F.struct("node", "n_shingles", "bitmap")).alias("members"))
    clusters = connected_components(rough.select("members").mapInArrow(links, "a long, b long"))

    members = stored(clusters.join(groups.select(F.col("first_id").alias("node"), "set_key", "n_shingles"), "node"),
                     "members")
    parts = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    placed = members.join(parts, "component").withColumn("block", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
    blocks = (_possible_members(docs, members).join(placed.withColumnRenamed("node", "doc_id"), "doc_id")
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("component", "doc_id", "text", "set_key", "block",
                      F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    compared = stored(blocks.groupBy("component", "left", "right").applyInPandas(
        _compare_block(width, percent), "a long, b long, links long"), "compared")
    reached = connected_components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("n_links"))
    found = (groups.select("n_shingles", "set_key", "first_id")
             .join(reached.withColumnRenamed("node", "first_id"), "first_id", "left")
             .join(links, "first_id", "left")
             .select("n_shingles", "set_key", F.coalesce("component", "first_id").alias("component_id"), "n_links"))
    return signed.drop("keys", "bitmap", "outline").join(found, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 90 percent overlap of their three-word shingles."""
    return near_duplicate_groups(documents(spark, base_dir), width=3, percent=90)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Near duplicates share 80 percent of their five-word shingles.  Rows are told
    apart by a hash of doc_id and text, so rows without doc_id, or with one that
    other texts have too, go only if their text resembles a kept one.  Equal
    rows count as one.  Documents without words stay.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    named = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = named.groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
