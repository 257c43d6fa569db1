import os

import pytest
from tokenizers import Tokenizer

from salestats.llm.token_counts import PieceCounter, count_tokens, document_token_counts

TEXTS = [
    None, "", " ", "\n\n  \t x", "I'll say: it's   12 o'clock!!\r\n  Then", "naïve Ünïcödé straße — ‘quoted’", "日本語 と かな 123",
    "before<|endoftext|>after <|endoftext|><|endoftext|>", "a" * 5000, "word " * 3000 + "rare" * 20, "\x1c\x1d odd \x85\xa0 spaces .",
    "ՠ ֋ ౜ new letters", "😀😀 emoji 👩‍👩‍👧", "SAME text", "SAME text",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(None if i == 3 else i // 2, text, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(3)
    got = sorted(map(tuple, count_tokens(docs, path).collect()), key=str)
    tokenizer = Tokenizer.from_file(path)
    want = [(r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert got == sorted(want, key=str)


def test_an_empty_table_gives_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_every_character_falls_into_the_same_piece_as_with_the_tokenizer():
    counter = PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    cut = counter.tokenizer.pre_tokenizer
    for code in [*range(0xD800), *range(0xE000, 0x11000)]:
        text = f"a{chr(code)}b {chr(code)}1 {chr(code)}"
        assert sorted(counter.pieces(text)[0].elements()) == sorted(text[a:b] for _, (a, b) in cut.pre_tokenize_str(text))


def test_documents_over_the_limit_are_marked(spark, data_root):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = document_token_counts(spark, f"{data_root}/odd").collect()
    assert len(rows) == len(docs)
    for r in rows:
        n = len(tokenizer.encode(docs[r["doc_id"]] or "", add_special_tokens=False).ids)
        assert (r["n_tokens"], r["over_limit"]) == (n, n > 1024)
