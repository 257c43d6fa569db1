"""Per-store daily totals kept current while sale lines arrive as a stream.

Lines arrive in any load order, possibly weeks after their sale and possibly
twice.  Each micro-batch keeps its valid lines, drops those whose copy key an
earlier batch has counted, and writes the counts and sums it adds.  Counted
keys lie in a table partitioned by load day, so a batch reads only the days of
its own lines, and no line is dropped for being late.

Every batch writes into folders of its own, which a replay overwrites, so a
restart from the checkpoint neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salestats.sources.tables import TICKET_LINE_COPY_KEY, TICKET_LINES_SCHEMA


def _valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("units") > 0) & (F.col("amount") > 0) & F.col("birth_date").isNotNull()
                       & F.col("sold_at").isNotNull() & F.col("store_id").isNotNull())


def _totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store_id", F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.sum("amount").alias("total_amount"))


COUNTED_SCHEMA = "line_id bigint, loaded_at timestamp_ntz, batch_id bigint, load_day date"


def add_batch(batch: DataFrame, batch_id: int, sink_dir: str) -> None:
    """Write what the batch's lines add to the totals, and the keys it has counted."""
    spark = batch.sparkSession
    # Only what the totals need is shuffled and kept.
    lines = _valid_lines(batch).select(*TICKET_LINE_COPY_KEY, "store_id", "sold_at", "amount").dropDuplicates(
        TICKET_LINE_COPY_KEY).withColumn("load_day", F.to_date("loaded_at"))
    days = [r[0] for r in _valid_lines(batch).select(F.to_date("loaded_at")).distinct().collect()]
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(f"{sink_dir}/counted").where(
        (F.col("batch_id") < batch_id) & F.col("load_day").isin(days))
    new = lines.join(counted, [*TICKET_LINE_COPY_KEY, "load_day"], "left_anti").persist()
    _totals(new).write.mode("overwrite").parquet(f"{sink_dir}/updates/batch_id={batch_id}")
    # Keys of a day are brought together first, else every task would write a file for every day.
    new.select(*TICKET_LINE_COPY_KEY, "load_day").hint("rebalance", "load_day").write.mode("overwrite").partitionBy("load_day").parquet(
        f"{sink_dir}/counted/batch_id={batch_id}")
    new.unpersist()


def start_daily_totals(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(TICKET_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    spark.createDataFrame([], COUNTED_SCHEMA).write.mode("append").partitionBy("batch_id", "load_day").parquet(
        f"{sink_dir}/counted")
    writer = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, sink_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current per-store daily totals: the sum of what all batches added."""
    return spark.read.parquet(f"{sink_dir}/updates").groupBy("store_id", "day").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("total_amount").alias("total_amount"))


def daily_totals_batch(lines: DataFrame) -> DataFrame:
    """The same result computed in batch over a whole table (the stream's reference)."""
    return _totals(_valid_lines(lines).dropDuplicates())


# Reference SQL (DuckDB): the final streamed result equals this batch query.
STREAM_DAILY_TOTALS_SQL = """
SELECT store_id, CAST(sold_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_lines, sum(amount) AS total_amount
FROM (SELECT DISTINCT * FROM ticket_lines
      WHERE units > 0 AND amount > 0 AND birth_date IS NOT NULL AND sold_at IS NOT NULL
        AND store_id IS NOT NULL)
GROUP BY 1, 2
"""
