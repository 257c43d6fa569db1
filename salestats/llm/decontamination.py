"""Benchmark passages inside documents, by a prefix-filtered containment join.

Every run of ``window`` neighbouring words of a benchmark item is a set of word
shingles that a document must contain completely.  So it suffices to join on
one shingle of each window: the one that is rarest in the corpus.  A match
fixes where the window would start; it must fit into the document, and all of
its words are then compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.batches import byte_slices
from salestats.llm.tables import documents
from salestats.llm.words import ALPHANUMERIC, hash_words, shingle_hashes
from salestats.sources.tables import read_table

#: Benchmark text (UTF-8 bytes) that is sent to the executors at once.
BLOCK_BYTES = 16 << 20
SHINGLE_WORDS = 3
#: Document text that is searched at once.
SLICE_BYTES = 1 << 20


class Windows(NamedTuple):
    """Distinct word windows of equal length and the items that have them."""

    words: np.ndarray        # one row of word hashes per window
    items: list[list[str]]


class Keys(NamedTuple):
    """The shingle to join on for each window, sorted, and its place in the window."""

    shingle: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def item_windows(items: list[tuple[str, bytes | None]], window: int) -> list[Windows]:
    """Windows of the items by length; a shorter item is one window of its own length."""
    words, bounds = hash_words([text for _, text in items], ALPHANUMERIC)
    by_length: dict[int, dict[bytes, tuple[np.ndarray, set]]] = {}
    for (item, _), a, b in zip(items, bounds[:-1], bounds[1:]):
        length = int(min(window, b - a))
        for start in range(a, b - length + 1) if length else ():
            part = words[start:start + length]
            by_length.setdefault(length, {}).setdefault(part.tobytes(), (part, set()))[1].add(str(item))
    return [Windows(np.stack([w for w, _ in found.values()]), [sorted(names) for _, names in found.values()])
            for _, found in sorted(by_length.items())]


def _width(windows: Windows) -> int:
    return min(SHINGLE_WORDS, windows.words.shape[1])


def _window_shingles(windows: Windows) -> np.ndarray:
    width = _width(windows)
    flat = shingle_hashes(windows.words.ravel(), width)
    flat = np.concatenate([flat, np.zeros(width - 1, np.uint64)]).reshape(windows.words.shape)
    return flat[:, :windows.words.shape[1] - width + 1]


def _places(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values that are among the keys.  A bit table drops most others first."""
    bits = np.zeros(1 << 20, bool)
    bits[sorted_keys & np.uint64(0xFFFFF)] = True
    at = np.flatnonzero(bits[values & np.uint64(0xFFFFF)])
    found = np.searchsorted(sorted_keys, values[at])
    hit = sorted_keys[np.minimum(found, len(sorted_keys) - 1)] == values[at]
    return at[hit], found[hit]


def _count_shingles(block) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(_width(w), np.unique(_window_shingles(w))) for w in block.value]
        for batch in (part for whole in batches for part in byte_slices(whole, "text", SLICE_BYTES)):
            words, _ = hash_words(batch["text"].cast(pa.binary()).to_pylist(), ALPHANUMERIC)
            for width, keys in known:
                _, found = _places(keys, shingle_hashes(words, width))
                shingle, n = np.unique(keys[found], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], names=["shingle", "n"])
    return run


def rarest_keys(windows: Windows, counts: dict[int, int]) -> Keys:
    shingles = _window_shingles(windows)
    order = np.array([counts.get(int(s), 0) for s in shingles.view(np.int64).ravel()]).reshape(shingles.shape)
    offset = order.argmin(axis=1)
    key = shingles[np.arange(len(shingles)), offset]
    by_key = np.argsort(key, kind="stable")
    return Keys(key[by_key], by_key, offset[by_key])


def occurrences(words: np.ndarray, bounds: np.ndarray, windows: Windows, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every place where a window stands in one text."""
    length = windows.words.shape[1]
    distinct, first, size = np.unique(keys.shingle, return_index=True, return_counts=True)
    at, found = _places(distinct, shingle_hashes(words, _width(windows)))
    repeat = size[found]
    entry = np.repeat(first[found] - np.concatenate([[0], np.cumsum(repeat)[:-1]]), repeat) + np.arange(repeat.sum())
    start, window = np.repeat(at, repeat) - keys.offset[entry], keys.window[entry]
    text = np.searchsorted(bounds, np.repeat(at, repeat), side="right") - 1
    fits = (start >= bounds[text]) & (start + length <= bounds[text + 1])
    start, window = start[fits], window[fits]
    for k in range(length):
        same = words[start + k] == windows.words[window, k]
        start, window = start[same], window[same]
    return start, window


def _hits(texts: pa.Array, block: list[tuple[Windows, Keys]]) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """Word bounds of the texts, whether each word lies in a window, and each text's items."""
    words, bounds = hash_words(texts.cast(pa.binary()).to_pylist(), ALPHANUMERIC)
    hit, items = np.zeros(len(words), bool), [set() for _ in range(len(texts))]
    for windows, keys in block:
        start, window = occurrences(words, bounds, windows, keys)
        for k in range(windows.words.shape[1]):
            hit[start + k] = True
        pairs = np.unique(np.stack([np.searchsorted(bounds, start, side="right") - 1, window]), axis=1)
        for text, number in pairs.T:
            items[text].update(windows.items[number])
    return bounds, hit, items


def _match(block) -> Callable:
    """Add a benchmark block's spans and items to what earlier blocks found in each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text", SLICE_BYTES)):
            bounds, hit, items = _hits(batch["text"], block.value)
            for start, spans, names, found in zip(bounds, batch["spans"].to_pylist(), batch["items"].to_pylist(), items):
                found.update(names)
                for span in spans:
                    hit[start + span["first"]:start + span["end"]] = True
            spans = []
            for a, b, found in zip(bounds[:-1], bounds[1:], items):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].view(np.int8), [0]]))) if found else ()
                spans.append([{"first": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(np.diff(bounds)),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(found) for found in items], pa.list_(pa.string()))],
                names=["doc_id", "text", "n_words", "spans", "items"])
    return run


def _is_clean(block) -> Callable:
    """Says of each text whether it holds no passage, so that only the verdict comes back from Python."""
    @F.arrow_udf("boolean")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = byte_slices(pa.record_batch([texts], names=["text"]), "text", SLICE_BYTES)
            yield pa.array([not found for part in parts for found in _hits(part["text"], block.value)[2]], pa.bool_())
    return run


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes | None]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if row[0] is None or not row[1]:
            continue
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _prepared_blocks(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> Iterator:
    """Broadcast windows and join keys of each block of the benchmark."""
    context = docs.sparkSession.sparkContext
    for items in _blocks(benchmark, block_bytes):
        if windows := item_windows(items, window):
            counts = docs.select("text").mapInArrow(_count_shingles(context.broadcast(windows)), "shingle long, n long")
            seen = {r.shingle: r.n for r in counts.groupBy("shingle").agg(F.sum("n").alias("n")).toLocalIterator()}
            yield context.broadcast([(w, rarest_keys(w, seen)) for w in windows])


def contained_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Word spans of each document that stand in a benchmark item.

    Words are lower-cased runs of ASCII letters, ASCII digits and characters
    beyond ASCII.  Returns doc_id, n_words, spans (first word and end, merged)
    and items (sorted ids of the items found).  Benchmark text is sent to the
    executors in blocks of ``block_bytes``, which each document passes one after
    the other.  A null text has no words; items without id or text are ignored.
    Every row has its own result, repeated ones and those without doc_id too.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, "
              "spans array<struct<first: long, end: long>>, items array<string>")
    found = docs.select("doc_id", "text", F.expr("cast(array() as array<struct<first: long, end: long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    nothing = docs.sparkSession.sparkContext.broadcast([])
    for block in list(_prepared_blocks(docs.select("text"), benchmark, window, block_bytes)) or [nothing]:
        found = found.mapInArrow(_match(block), schema)
    return found.drop("text")


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    kept = docs
    for block in _prepared_blocks(docs, benchmark, window, block_bytes):
        kept = kept.where(_is_clean(block)("text"))
    return kept


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark items, and in which."""
    found = contained_passages(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return without_passages(docs, read_table(spark, base_dir, "benchmark"))
