"""Readers for the sales tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a sale line, in export order, with their Spark types.
SALE_COLUMNS = [
    ("sold_at", T.TimestampNTZType()),
    ("channel", T.StringType()),
    ("sku", T.StringType()),
    ("product", T.StringType()),
    ("units", T.LongType()),
    ("discount", T.DoubleType()),
    ("amount", T.DoubleType()),
    ("receipt_id", T.LongType()),
    ("store_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("national_id", T.StringType()),
    ("first_names", T.StringType()),
    ("last_names", T.StringType()),
    ("birth_date", T.DateType()),
    ("gender", T.LongType()),
]

TICKET_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in SALE_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

TICKET_LINE_COLUMNS = [f.name for f in TICKET_LINES_SCHEMA.fields]

# Rows of ticket_lines that agree on these columns are copies, equal in every
# column.  A job that keeps only some columns can therefore de-duplicate on
# the key plus those columns and shuffle far less than the whole row.
TICKET_LINE_COPY_KEY = ["line_id", "loaded_at"]

EXPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("declared_lines", T.LongType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

SCHEMAS = {
    "ticket_lines": TICKET_LINES_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def table_version(spark: SparkSession, base_dir: str, name: str) -> tuple:
    """Changes whenever a file of the table is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base_dir, name))
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    return tuple(files.agg(F.count("*"), F.sum("h")).first())


def ticket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticket_lines")


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_files")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")
