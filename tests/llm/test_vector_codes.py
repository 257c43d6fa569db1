import hashlib
import math

import numpy as np
import pytest

from salestats.llm.metric_tree import build_tree, nearest_entries
from salestats.llm.vector_codes import compress_vectors, embedding_codes


def nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(2).argmin(1)


@pytest.mark.parametrize("count,span", [(1, 1), (2, 3), (97, 1), (400, 4), (3000, 200)])
def test_tree_finds_the_first_nearest_entry_of_every_point(count, span):
    points = np.random.default_rng(count).integers(-span, span, (count, 3))
    entries = np.concatenate([points[:20], points[:5], [[span, span, span]]])
    codes = np.full(count, -1)
    sums, counts = nearest_entries(build_tree(points), points, entries, codes)
    want = nearest(points, entries)
    assert (codes == want).all() and (counts == np.bincount(want, minlength=len(entries))).all()
    assert (sums == [points[want == e].sum(0) for e in range(len(entries))]).all()


def reference_codes(vectors, parts, entries, rounds):
    whole = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    codes, books = [], []
    for part in np.split(whole, parts, 1):
        book = part[:entries].copy()
        for _ in range(rounds):
            near = nearest(part, book)
            for e in set(near.tolist()):
                book[e] = part[near == e].sum(0) // (near == e).sum()
        codes.append(nearest(part, book))
        books.append(book)
    error = sum(((part - book[c]) ** 2).sum(1) for part, book, c in zip(np.split(whole, parts, 1), books, codes))
    return np.stack(codes, 1).tolist(), error.tolist(), np.stack(books)


def test_codes_equal_a_comparison_of_all_parts_with_all_entries(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.2, (300, 8)).astype(np.float32).tolist()
    vectors[7] = vectors[3]
    odd = [(500, None, 1), (501, [], 1), (502, [0.1, None] * 4, 1), (503, [math.nan] * 8, 1),
           (504, [math.inf] + [0.0] * 7, 1), (505, [0.5] * 6, 1)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got, books = compress_vectors(table, parts=4, entries=16)
    found = sorted(got.collect())
    codes, error, want = reference_codes(vectors, 4, 16, 2)
    assert [r["key"] for r in found] == list(range(300))
    assert [r["codes"] for r in found] == codes and [r["error"] for r in found] == error
    assert (books == want).all()


def test_tables_without_usable_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")
    got, books = compress_vectors(table)
    assert got.collect() == [] and books.size == 0


def test_embedding_codes_state_the_error_of_each_label_and_one_digest(spark, data_root):
    rows = embedding_codes(spark, f"{data_root}/odd").collect()
    table = [r for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").orderBy("vec_id").collect()
             if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    codes, error, books = reference_codes([r["embedding"] for r in table], 16, 64, 2)
    totals = {}
    for r, e in zip(table, error):
        totals[r["label"]] = totals.get(r["label"], 0) + e
    want = [(r["vec_id"], bytes(c).hex(), e, totals[r["label"]]) for r, c, e in zip(table, codes, error)]
    assert sorted(tuple(r)[:4] for r in rows) == want
    assert {r["codebooks_sha256"] for r in rows} == {
        hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()}
