"""A reproducible shuffle into shards by a keyed permutation of row numbers.

Row numbers 0 to n - 1 are permuted by a Feistel network over a slightly larger
domain; a result outside 0 to n - 1 is permuted again until it falls inside
(cycle walking).  Shard and slot follow from the permuted number, so anyone who
knows n and the seed can compute where a row went.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.ordering import with_position
from salestats.llm.tables import documents
from salestats.llm.words import mixed
from salestats.session import stored

ROUNDS = 6


def permuted(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Images of row numbers under a permutation of 0 to total - 1."""
    side = max(1, math.isqrt(max(0, total - 1)) + 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed & (2 ** 63 - 1)) * np.uint64(ROUNDS))
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = np.divmod(out[walking], np.uint64(side))
        for key in keys:
            left, right = right, (left + mixed(right ^ key)) % np.uint64(side)
        out[walking] = left * np.uint64(side) + right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def shard_and_slot(numbers: np.ndarray, total: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    place = permuted(numbers, total, seed)
    return place % shards, place // shards


def shuffled_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard and slot of every document: shard row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32,
    row_number (by doc_id), shard and slot (gapless from 0 in each shard).
    Texts stay where they are; only these narrow rows are sorted.  A null text
    counts as empty.  Rows with equal or null doc_id are numbered one after
    another, by size and checksum.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    narrow = stored(docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32"),
                                F.coalesce(F.col("doc_id"), F.lit(-(2 ** 63))).cast("long").alias("order_key")), "sizes")
    numbered, total = with_position(narrow, "order_key", ["size", "text_crc32"], F.lit(1).cast("long"), "row_number")

    @F.pandas_udf("shard int, slot long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        shard, slot = shard_and_slot(numbers.to_numpy(), total, shards, seed)
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    return numbered.withColumn("place", place("row_number")).select(
        "doc_id", "size", "text_crc32", "row_number", "place.shard", "place.slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents shuffled into 16 shards of equal row counts."""
    return shuffled_into_shards(documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")
