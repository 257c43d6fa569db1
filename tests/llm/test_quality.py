"""Counts against plain Python, and verdicts on lines made up for the tests."""

import collections
import re

from salestats.llm.quality import document_quality, keep_good_documents, line_fault, line_quality

DOCS = "doc_id long, text string, lang string, n_chars long, kept string"
GOOD = "It was a fine day, and {} people went to the old market near river number {}.\n"
PAGE = "".join(" ".join(f"word{k}of{j}" for j in range(12)).capitalize() + ".\n" for k in range(9))


def plain_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
    seen = collections.Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    texts = [None, "", "\n \n", PAGE, PAGE * 2, "a b c a b c a b", "é ñ|ñ <x> z\x1c", "x " * 3000, "y" * 90000,
             "one\ntwo\none\n one\none", "a b c", "a b"]
    docs = spark.createDataFrame([(k, t, "en", 1, "clash") for k, t in enumerate(texts)], DOCS).repartition(2)
    rows = {r.doc_id: r for r in line_quality(docs).collect()}
    for k, text in enumerate(texts):
        r, expected = rows[k], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_line_rules():
    assert line_fault(b"Home | News | Sport | Contact") == "navigation"
    assert line_fault(b"All rights reserved. Privacy Policy") == "boilerplate"
    assert line_fault(b"Buy*** now### and%%% save$$$ today&&&") == "symbols"
    assert line_fault(b"WIN! BIG! MONEY! RIGHT! NOW!") == "shouting"
    assert line_fault(b"word " * 40) == "repetition"
    for fine in (b"", b"  ", b"A title", b"Wait! What?", GOOD.encode(), "¿Qué es esto, señor?".encode()):
        assert line_fault(fine) is None


def test_stage_removes_lines_and_rejected_documents(spark):
    menu = "Home | News | Sport | Contact\n"
    rows = [(1, menu + PAGE, "en", 5, "a"), (2, menu * 60, "en", 5, "b"), (3, PAGE, None, 5, None), (4, None, "x", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in keep_good_documents(spark, docs, "").collect()}
    assert set(got) == {1, 3} and got[1].text == PAGE == got[3].text and got[1].n_chars == len(PAGE)
    assert keep_good_documents(spark, docs, "").columns == docs.columns
    assert line_quality(docs.limit(0)).count() == 0


def test_verdicts_agree_with_labels(spark, data_root):
    base = f"{data_root}/sf0.1"
    found = document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in found.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert counts[1, True] >= 0.99 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts.get((0, True), 0))
