"""Containment against a plain search, on texts made up for the tests."""

import hashlib
import random
import re

from salestats.llm import decontamination
from salestats.llm.decontamination import contained_passages, without_passages

DOCS = "doc_id long, text string, items string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        length = min(window, len(item))
        parts = {tuple(item[k:k + length]) for k in range(len(item) - length + 1)} if length else ()
        for k in range(len(doc) - length + 1):
            if tuple(doc[k:k + length]) in parts:
                hit.update(range(k, k + length))
                names.add(name)
    return len(doc), hit, sorted(names)


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ça", "x1", "a", "b"] + [f"v{k}" for k in range(60)]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 9, 10, 11, 40])))) for k in range(25)]
    items += [("long", " ".join(rng.choices(vocabulary, k=300))), ("copy", items[3][1]), ("none", None), ("", "..."),
              ("same", "la " * 14)]
    docs = []
    for k in range(60):
        text = rng.choices(vocabulary, k=rng.choice([0, 3, 50, 200]))
        for _ in range(rng.choice([0, 1, 3])):
            source = words(rng.choice(items)[1])
            at = rng.randrange(len(source) + 1)
            text += [w.upper() for w in source[at:at + rng.choice([5, 10, 25])]]
        docs.append((k, rng.choice([" ", ", ", "\n"]).join(text), "clash"))
    return docs + [(100, None, None), (101, "la " * 30, "x"), (3, docs[3][1], "clash")], items


def test_spans_and_items_equal_a_plain_search(spark):
    rows, items = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (decontamination.BLOCK_BYTES, 300):
        found = {r.doc_id: r for r in contained_passages(docs, benchmark, block_bytes=size).collect()}
        clean = {r.doc_id for r in without_passages(docs, benchmark, block_bytes=size).collect()}
        for doc_id, text, _ in rows:
            n, hit, names = brute_force(text, items, 10)
            row = found[doc_id]
            assert row.n_words == n and list(row["items"]) == names
            assert {k for s in row.spans for k in range(s.first, s.end)} == hit
            assert (doc_id in clean) == (not hit)


def test_each_row_has_its_own_result_with_one_and_with_many_blocks(spark):
    items = [("a", "one two three four five six seven eight nine ten"), ("b", "red green blue"), ("c", "up down left right")]
    rows = [(1, "red green blue sky", ""), (1, "up down left right", ""), (None, "red green blue sky", ""),
            (None, "one more text here", ""), (1, "red green blue sky", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame(rows, DOCS).repartition(2)
    for size in (decontamination.BLOCK_BYTES, 1):
        found = [(r.doc_id, r.n_words, r["items"]) for r in contained_passages(docs, benchmark, block_bytes=size).collect()]
        assert sorted(found, key=str) == sorted(
            [(1, 4, ["b"]), (1, 4, ["c"]), (None, 4, ["b"]), (None, 4, []), (1, 4, ["b"])], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], DOCS)
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.spans) for r in contained_passages(docs, nothing).collect()] == [(2, [])]
    assert without_passages(docs, nothing).count() == 1
    assert contained_passages(docs.limit(0), nothing).count() == 0


def test_digest_of_item_ids(spark, data_root):
    rows = decontamination.contaminated_documents(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 200 and any(r.contaminated for r in rows)
    assert all(r.items_sha256 == hashlib.sha256(b"").hexdigest() for r in rows if not r.n_items)
