"""Reading document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestats.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")
