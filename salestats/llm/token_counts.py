"""Numbers of tokens per text, without making the token ids of any text.

A tokenizer first cuts a text into small pieces (a word with the space before
it, a number, punctuation) and encodes each one on its own.  So every distinct
piece of the corpus is encoded once, and a text's count is the sum over its
pieces.  Pieces that make up a noticeable share of all text are few; they are
handed to every task.  The others are joined by piece, none of them often
enough to burden one task.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salestats.llm.batches import byte_slices
from salestats.llm.tables import documents
from salestats.llm.tokens import default_vocabulary
from salestats.session import stored

#: There are fewer common pieces than this: each makes up more than one part in so many.
COMMON_PIECES = 1_000_000
#: Longer pieces are never common, which bounds the size of the common ones.
COMMON_CHARACTERS = 40
SLICE_BYTES = 4 << 20

#: The split pattern that byte-level vocabularies name in short.
_BYTE_LEVEL = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters on whose class all versions of Unicode agree; texts with others are left to the tokenizer.
_OTHERS = regex.compile("[^\x00-\x1b\x20-Ƞ‐-‧]")


class PieceCounter:
    """Cuts texts into the pieces that a vocabulary file's tokenizer encodes one by one."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        with open(vocabulary, encoding="utf-8") as file:
            setting = json.load(file)
        cut = setting["pre_tokenizer"] or {}
        self.plain = (setting["normalizer"] is None and cut.get("type") == "ByteLevel" and cut["use_regex"]
                      and not cut["add_prefix_space"])
        marks = sorted((t["content"] for t in setting["added_tokens"]), key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, marks))) if marks else None

    def pieces(self, text: str) -> tuple[Counter[str], int]:
        """Pieces with their frequencies, and the number of added tokens whose string stands in the text."""
        parts = self.marks.split(text) if self.marks else [text]
        found: Counter[str] = Counter()
        for part in parts:
            if self.plain and not _OTHERS.search(part):
                found.update(_BYTE_LEVEL.findall(part))
            elif part:
                if self.tokenizer.normalizer:
                    part = self.tokenizer.normalizer.normalize_str(part)
                found.update(part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))
        return found, len(parts) - 1

    def tokens(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece."""
        return [len(found.ids) for found in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]


def _frequencies(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of a task's texts, summed over slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                total: Counter[str] = Counter()
                for text in part["text"].to_pylist():
                    total.update(counter.pieces(text or "")[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                    names=["piece", "frequency"])
    return run


def _piece_tokens(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for part in byte_slices(batch, "piece", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part["piece"], part["frequency"], pa.array(counter.tokens(part["piece"].to_pylist()), pa.int64())],
                    names=["piece", "frequency", "tokens"])
    return run


def _known_and_open(vocabulary: str, common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text, the tokens of its common pieces, and its other pieces with their frequencies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, tokens = PieceCounter(vocabulary), common.value
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                known, rest = [], []
                for text in part["text"].to_pylist():
                    found, total = counter.pieces(text or "")
                    others = []
                    for piece, times in found.items():
                        if piece in tokens:
                            total += times * tokens[piece]
                        else:
                            others.append((piece, times))
                    known.append(total)
                    rest.append(others)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(known, pa.int64()),
                     pa.array(rest, pa.map_(pa.string(), pa.int64()))], names=["doc_id", "n_bytes", "known", "rest"])
    return run


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Columns doc_id, n_bytes (UTF-8) and n_tokens for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a tokenizer file in JSON on every executor.
    The counts are those of its library without tokens added around a text;
    the string of an added token inside a text counts as that one token.  A
    null text counts as empty; repeated rows and rows without doc_id stay.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    frequencies = texts.select("text").mapInArrow(_frequencies(vocabulary), "piece string, frequency long")
    pieces = stored(frequencies.groupBy("piece").agg(F.sum("frequency").alias("frequency")).mapInArrow(
        _piece_tokens(vocabulary), "piece string, frequency long, tokens long"), "pieces")
    total = pieces.agg(F.sum("frequency")).first()[0] or 0
    is_common = (F.col("frequency") > total / COMMON_PIECES) & (F.length("piece") <= COMMON_CHARACTERS)
    common = docs.sparkSession.sparkContext.broadcast(
        {r["piece"]: r["tokens"] for r in pieces.where(is_common).select("piece", "tokens").collect()})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(
        _known_and_open(vocabulary, common), f"doc_id {id_type}, n_bytes long, known long, rest map<string, long>"
    ).withColumn("row", F.monotonically_increasing_id()), "piece-frequencies")
    rest = rows.select("row", F.explode("rest").alias("piece", "times")).join(pieces.where(~is_common), "piece")
    return rows.join(rest.groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more")), "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str, most: int = 1024) -> DataFrame:
    """Token counts of ``documents``, and which documents do not fit a context of ``most`` tokens."""
    return count_tokens(documents(spark, base_dir), default_vocabulary()).withColumn("over_limit", F.col("n_tokens") > most)
