"""Line-first cleaning of documents.

Each line is judged on its own: navigation bars, boilerplate phrases, symbol
noise, shouting and endless repetition fail.  Failing lines are removed, and a
document that loses too much of its text is rejected as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.batches import byte_slices
from salestats.llm.tables import documents
from salestats.llm.words import SPACES, hash_words, separator_table, shingle_hashes

#: A document must keep at least this share of its word characters.
LEAST_KEPT_SHARE = 0.5
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

#: Text that is judged at once.
SLICE_BYTES = 1 << 20

#: Separators of navigation bars, stand-alone between short items.
NAVIGATION_MARKS = frozenset([b"|", b">", b">>", "»".encode(), "›".encode(), "•".encode(), "·".encode()])
#: Phrases of page furniture.  A line fails when it has one and is short.
BOILERPLATE = re.compile(
    rb"(?i)cookie policy|privacy policy|terms of (use|service)|all rights reserved|accept (all )?cookies|"
    rb"enable javascript|subscribe to our newsletter|sign up for our newsletter|log ?in to (continue|comment)|"
    rb"skip to (main )?content|back to top|click here|share (this )?on (facebook|twitter)|lorem ipsum")
BOILERPLATE_WORDS = 30
SYMBOLS = b"#*$%&|<>"
NOISE = re.compile(rb"[#*$%&|<>{}\\^~=_]{2,}|!{2,}|\?{2,}")
LINE_RULES = ("navigation", "boilerplate", "symbols", "shouting", "repetition")


def line_fault(line: bytes) -> str | None:
    """Name of the first rule that a line breaks, or None.  Blank lines pass."""
    words = line.split()
    count = len(words)
    if not count:
        return None
    if 3 * sum(w in NAVIGATION_MARKS for w in words) >= max(count - 1, 3):
        return "navigation"
    if count <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if count >= 5:
        if 3 * len(NOISE.findall(line)) >= count:
            return "symbols"
        if line.count(b"!") * 3 >= count and line.upper() == line:
            return "shouting"
        if count >= 20 and 5 * len(set(words)) < count:
            return "repetition"
    return None


def clean_lines(text: bytes) -> tuple[bytes, dict[str, int]]:
    """The text without failing lines, and how many lines failed by each rule."""
    kept, failed = [], dict.fromkeys(LINE_RULES, 0)
    for line in text.split(b"\n"):
        fault = line_fault(line)
        if fault:
            failed[fault] += 1
        else:
            kept.append(line)
    return b"\n".join(kept), failed


def _count(texts: list[bytes], marked: bytes) -> np.ndarray:
    """Per text, the number of bytes that the translation ``marked`` maps to 1."""
    return np.array([t.translate(marked).count(1) for t in texts], np.int64)


#: First bytes of characters that belong to words, and symbol characters.
_WORD_STARTS = bytes(int(b not in SPACES and b & 0xC0 != 0x80) for b in range(256))
_SYMBOL_MARKS = bytes(int(b in SYMBOLS) for b in range(256))
_CASED = separator_table(SPACES, fold_case=False)


def repeated_words(texts: list[bytes], width: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Per text its words, and how many lie in word windows that occur twice or more in it."""
    words, bounds = hash_words(texts, _CASED)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    windows = shingle_hashes(words, width)
    covered = np.zeros(len(words), bool)
    if len(windows):
        inside = np.flatnonzero(owner[:len(windows)] == owner[width - 1:])
        keys = windows[inside] + owner[inside] * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        twice = inside[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else inside
        for k in range(width):
            covered[twice + k] = True
    totals = np.concatenate([[0], np.cumsum(covered)])
    return np.diff(bounds), totals[bounds[1:]] - totals[bounds[:-1]]


def _repeated_lines(text: bytes) -> int:
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip():
            seen.add(line)
    return repeats


REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, kept_share double, clean_text string, n_failed_lines map<string,long>")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in byte_slices(whole, "text", SLICE_BYTES)):
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        n_words, repeats = repeated_words(texts)
        chars = _count(texts, _WORD_STARTS)
        failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n_words)
        cleaned = [clean_lines(t) for t in texts]
        share = _count([c for c, _ in cleaned], _WORD_STARTS) / np.maximum(chars, 1)
        columns = [batch["doc_id"], pa.array(n_words), pa.array(chars), pa.array(_count(texts, _SYMBOL_MARKS)),
                   pa.array([_repeated_lines(t) for t in texts], pa.int64()), pa.array(repeats), pa.array(failed),
                   pa.array(~failed & (share >= LEAST_KEPT_SHARE)), pa.array(share),
                   pa.array([c for c, _ in cleaned], pa.binary()).cast(pa.string()),
                   pa.array([[(k, v) for k, v in f.items() if v] for _, f in cleaned], pa.map_(pa.string(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            columns, names=["doc_id", *(part.split()[0] for part in REPORT.split(", "))])


def line_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by its lines.

    Returns doc_id, counts over the whole text (words, their characters,
    symbols, repeated lines, words in repeated three-word windows), the verdict
    ``kept``, the share of word characters that passed, the cleaned text and
    the failed lines by rule.  A null text counts as empty and is rejected.
    Rows are judged one by one, so repeated rows stay; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_report, f"doc_id {id_type}, {REPORT}")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality(documents(spark, base_dir)).drop("clean_text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass, without their failing lines.

    ``n_chars`` follows the text; all other columns stay as they are.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text", SLICE_BYTES)):
            report = next(_report(iter([batch.select(["doc_id", "text"])])))
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), report["clean_text"].cast(batch.schema.field(at).type))
            yield batch.filter(report["kept"])

    kept = docs.mapInArrow(keep, docs.schema)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
