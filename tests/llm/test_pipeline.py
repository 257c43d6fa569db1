"""The whole pipeline on a small table, with checks between its stages."""

import re

import corpus_pipeline
from salestats.llm.decontamination import contained_passages
from salestats.llm.near_duplicates import near_duplicate_groups


def test_stages_take_effect(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base).persist()
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns and counts[-1] <= counts[-2]
        if name == "near_duplicates":
            for width, percent in ((5, 80), (3, 90)):
                assert near_duplicate_groups(docs, width, percent).where("component_id <> doc_id").count() == 0
        if name == "decontamination":
            benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
            assert contained_passages(docs, benchmark).where("size(spans) > 0").count() == 0
        if name == "secrets":
            assert not [r for r in docs.collect() if re.search("AKIA[0-9A-Z]{16}", r.text)]
            kept = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == kept and len(kept) > 50


def test_run_returns_the_packed_pieces(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(pieces.columns) and pieces.count() > 50
