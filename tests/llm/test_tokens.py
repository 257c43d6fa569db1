"""Token ids, files, packing and shards: exact round trips on texts made up for the tests."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest

from salestats.llm.packing import hilbert_index, packed_sequences
from salestats.llm.sharding import permuted, shuffled_into_shards
from salestats.llm.token_files import (TokenFileWriter, pack_block, read_token_file, read_token_files, unpack_block,
                                       write_token_files)
from salestats.llm.tokens import default_vocabulary, encoder

TEXTS = [None, "", " ", "one", "a  b", " x ", "a\n b\n\nc", "Don't stop, café naïve. ½² 12.5 $3 a_b", "tab\tx y z",
         "“quoted” word — dash", "<|endoftext|> inside <|endoftext|>", "word " * 3000, "ñandú été. " * 200, "x" * 20000,
         ".", "a\nb. c,\nd", "same text", "same text", "\x1c odd \x85 spaces"]
SCHEMA = "doc_id long, text string, ids string, place long"


def plain_ids(text):
    tokenizer = encoder(default_vocabulary()).tokenizer
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def made_up(spark):
    rows = [(k * 7 % 19, t, "clash", 1) for k, t in enumerate(TEXTS)] + [(3, "repeated row", "x", 2)] * 2
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_word_cache_gives_the_ids_of_whole_texts():
    encode = encoder(default_vocabulary()).encode
    data = [None if t is None else t.encode() for t in TEXTS]
    for _ in range(2):
        assert [x.tolist() for x in encode(data)] == [plain_ids(t) for t in TEXTS]


@pytest.mark.parametrize("ids", [[0], [5, 5, 5], [1, 2 ** 32 - 1, 0], list(range(3000)), [7] * 500 + [2 ** 31]])
def test_blocks_round_trip(ids):
    assert unpack_block(pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_file_round_trip_over_block_borders():
    rng, stream = np.random.default_rng(1), io.BytesIO()
    stream.close = lambda: None
    docs = [(k or None, rng.zipf(1.3, n).clip(0, 50256).astype(np.uint32)) for k, n in enumerate([1, 40000, 0, 16384, 3] * 8)]
    writer = TokenFileWriter(stream)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    found = list(read_token_file(pa.BufferReader(stream.getvalue())))
    assert [(d, i.tolist()) for d, i in found] == [(d, i.tolist()) for d, i in docs]


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    rows, docs = made_up(spark)
    folder = f"file://{tmp_path}/tokens"
    found = read_token_files(write_token_files(docs, folder), folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    key = lambda doc_id, ids: (doc_id, tuple(ids))
    assert sorted(key(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(
        key(i, [*plain_ids(t), 2]) for i, t, *_ in rows)
    assert read_token_files(write_token_files(docs.limit(0), folder + "0"), folder + "0").count() == 0


def test_sequences_are_full_and_hold_every_id_once(spark):
    rows, docs = made_up(spark)
    pieces = packed_sequences(docs, length=64).orderBy("sequence_id", "offset").collect()
    place = 0
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == place and p.ids_crc32 == zlib.crc32(p.ids)
        place += p.length
    by_doc = {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc.setdefault(p.doc_id, []).append(p)
    assert place == sum(len(plain_ids(t)) + 1 for _, t, *_ in rows)
    for doc_id, text, *_ in rows:
        if sum(r[0] == doc_id for r in rows) == 1:
            ids = [x for p in by_doc[doc_id] for x in np.frombuffer(p.ids, "<u4").tolist()]
            assert ids == [*plain_ids(text), 0] and by_doc[doc_id][0].doc_tokens == len(ids)
    assert packed_sequences(docs.limit(0)).count() == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_permutation_and_shards(spark):
    for total in (1, 2, 3, 100, 4097):
        assert sorted(permuted(np.arange(total), total, 9).tolist()) == list(range(total))
    assert permuted(np.arange(100), 100, 1).tolist() != permuted(np.arange(100), 100, 2).tolist()
    rows, docs = made_up(spark)
    found = shuffled_into_shards(docs, 4).collect()
    counts = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert all(c == list(range(len(c))) for c in counts) and max(map(len, counts)) - min(map(len, counts)) <= 1
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert shuffled_into_shards(docs.limit(0)).count() == 0
