"""From raw documents to packed training sequences, one stored table after another.

Documents are cleaned line by line, near duplicates are reduced to one each,
benchmark passages and secrets are taken out, and the rest is packed into
sequences.  Each stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestats.llm.decontamination import without_benchmark
from salestats.llm.near_duplicates import one_of_each_group
from salestats.llm.packing import pack_documents
from salestats.llm.quality import keep_good_documents
from salestats.llm.secret_scan import mask_secrets
from salestats.llm.tables import documents
from salestats.session import stored

STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under a folder and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
