"""The join against a comparison of all pairs, on texts made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from salestats.llm.components import connected_components
from salestats.llm.near_duplicates import (common_shingles, folded, near_duplicate_groups, one_of_each_group, outline,
                                           parity_bitmap, possible_links, prefix)
from salestats.llm.words import hash_words, shingle_sets

SCHEMA = "doc_id long, text string, component_id string"


def _shingles(text):
    return shingle_sets(hash_words([text.encode()]), 3)[0]


def brute_force(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else (
            {tuple(w)} if w else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(label[a], label[b])
                    changed |= label[a] != low or label[b] != low
                    label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_documents():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["Ñandú", "été"]
    rows, passage = [], " ".join(rng.choices(vocabulary, k=12))
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 40, 90, 200]))
        for _ in range(rng.choice([1, 2, 8, 20])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words) if group % 3 else passage + "\n" + " ".join(words).upper())
    rows += [None, "", " \t\n", "one", "ONE", "one two", "two one", "a\x1cb c", "x" * 5000, "same " * 50]
    rng.shuffle(rows)
    return [(i * 3 + 1, text, "clash") for i, text in enumerate(rows)]


def test_groups_equal_all_pairs_comparison(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for width, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("salestats.llm.near_duplicates.BLOCK_MEMBERS", 4)
    rows = made_up_documents()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 3, 90)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "one two three four five six"
    docs = spark.createDataFrame([(5, text, "x"), (5, text, "x"), (2, text, None), (None, text, "y"), (9, None, "z")],
                                 SCHEMA)
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(docs).collect())
    assert got == [(-1, 2), (2, 2), (5, 2), (5, 2), (9, 9)]
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == ["", text]


def test_unrelated_documents_stay_whatever_their_ids(spark):
    texts = ["".join(f"{word}{k} " for k in range(20)) for word in ("red", "green", "blue")]
    docs = spark.createDataFrame([(None, texts[0], ""), (7, texts[1], ""), (7, texts[2], ""), (7, texts[2] + "more", "")], SCHEMA)
    assert {r.text.split("0")[0] for r in one_of_each_group(spark, docs, "").collect()} == {"red", "green", "blue"}
    assert one_of_each_group(spark, docs, "").count() == 3


def test_a_copy_with_an_added_passage_is_removed(spark):
    words = [f"w{k}" for k in range(460)]
    docs = spark.createDataFrame([(1, " ".join(words[:400]), ""), (2, " ".join(words), ""), (3, "something else", "")], SCHEMA)
    assert sorted(r.doc_id for r in one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, 100 + k) for k in range(1, 40)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == (
        {(k, 10) for k in range(10, 61)} | {(k, 100) for k in range(100, 140)})
    assert got.groupBy("node").count().where(F.col("count") > 1).count() == 0


def test_bitmaps_of_any_size_differ_by_no_more_bits_than_shingles():
    random = np.random.default_rng(3)
    shared = random.integers(0, 1 << 63, 3900, dtype=np.uint64)
    sets = [np.concatenate([shared, random.integers(0, 1 << 63, extra, dtype=np.uint64)]) for extra in (50, 100, 400)]
    bitmaps = [parity_bitmap(s) for s in sets]
    assert [len(b) for b in bitmaps] == [512, 512, 1024]
    for a in range(3):
        for b in range(a):
            differing = np.bitwise_count(folded(bitmaps[a], 512) ^ folded(bitmaps[b], 512)).sum()
            assert 0 < differing <= len(set(sets[a].tolist()) ^ set(sets[b].tolist()))


def test_common_shingles_are_counted_in_all_texts(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('made up words ', id) as text")
    assert common_shingles(docs, 3).max() >= 6000


def test_outlines_of_bitmaps_still_tell_unrelated_sets_from_similar_ones():
    random = np.random.default_rng(5)
    for size, percent, most in ((300, 90, 32), (4000, 90, 256), (4000, 80, 512)):
        base = random.integers(0, 1 << 63, size, dtype=np.uint64)
        near = np.concatenate([base[size // 50:], random.integers(0, 1 << 63, size // 50, dtype=np.uint64)])
        sets = [base, near, random.integers(0, 1 << 63, size, dtype=np.uint64)]
        bitmaps = [outline(parity_bitmap(s), size, percent) for s in sets]
        assert max(map(len, bitmaps)) <= most
        a, b = possible_links(np.arange(3), np.array([size] * 3), bitmaps, percent)
        assert list(zip(a, b)) == [(1, 0)]


def test_documents_are_looked_up_by_their_rarest_shingles(spark):
    # Made-up phrases, each in 10 of 20,000 texts: too few to be frequent, but enough to make many chance candidates.
    docs = spark.range(20000).selectExpr("id as doc_id", """concat('p', id % 2000, ' q r ', array_join(
        transform(sequence(1, 40), k -> concat('w', id, 'x', k)), ' ')) as text""")
    counts = common_shingles(docs, 3)
    for row in docs.where("doc_id % 100 = 0").collect():
        phrase = _shingles(f"p{row.doc_id % 2000} q r")
        assert not np.isin(prefix(np.sort(_shingles(row.text)), 90, counts), phrase).any()
