"""Products that customers buy on the same receipt.

Receipts with the same products are counted as one basket with a weight, so
popular combinations expand into pairs once.  Very large baskets are cut into
blocks that separate tasks expand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.operators.cleaning import valid_rows
from salestats.sources.tables import ticket_lines

#: Products of a basket that one task pairs with the products after them.
BLOCK = 200


def basket_pairs(lines: DataFrame, receipt: str = "receipt_id", product: str = "sku") -> DataFrame:
    """How often each pair of products shares a receipt, against how often chance would have it."""
    items = lines.where(F.col(receipt).isNotNull() & F.col(product).isNotNull())
    receipts = items.groupBy(receipt).agg(F.sort_array(F.collect_set(product)).alias("products"))
    baskets = receipts.groupBy("products").agg(F.count("*").alias("n_receipts"))
    single = baskets.select(F.explode("products").alias("sku"), "n_receipts").groupBy("sku").agg(
        F.sum("n_receipts").alias("n"))
    total = baskets.agg(F.sum("n_receipts").alias("n_all"))

    size = F.size("products")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (baskets.where(size > 1)
              .withColumn("start", F.explode(F.sequence(F.lit(1), size, F.lit(BLOCK))))
              .repartition(tasks, F.xxhash64("products"), "start"))
    firsts = blocks.select("products", "n_receipts", F.explode(
        F.sequence("start", F.least(F.col("start") + BLOCK - 1, size))).alias("i"))
    # The last product of a basket has none after it; its slice is empty.
    pairs = firsts.select(F.element_at("products", F.col("i")).alias("sku_a"), "n_receipts",
                          F.explode(F.slice("products", F.col("i") + 1, size)).alias("sku_b"))
    both = pairs.groupBy("sku_a", "sku_b").agg(F.sum("n_receipts").alias("n_both"))

    n_a, n_b, n_both, n_all = (F.col(c).cast("double") for c in ("n_a", "n_b", "n_both", "n_all"))
    return (both.join(single.select(F.col("sku").alias("sku_a"), F.col("n").alias("n_a")), "sku_a")
            .join(single.select(F.col("sku").alias("sku_b"), F.col("n").alias("n_b")), "sku_b")
            .crossJoin(F.broadcast(total))
            .select("sku_a", "sku_b", "n_a", "n_b", "n_both", (n_both / n_all).alias("support"),
                    (n_both / n_a).alias("confidence_ab"), (n_both / n_b).alias("confidence_ba"),
                    (n_both * n_all / (n_a * n_b)).alias("lift")))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of products found on one receipt, with support, confidence and lift."""
    return basket_pairs(valid_rows(ticket_lines(spark, base_dir)).where(~F.isnan("amount")))


# Reference SQL (DuckDB) for the product pairs.
PRODUCT_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT receipt_id, sku FROM ticket_lines
           WHERE units > 0 AND amount > 0 AND NOT isnan(amount) AND receipt_id IS NOT NULL AND sku IS NOT NULL),
s AS (SELECT sku, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(DISTINCT receipt_id) AS n FROM i),
p AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n
      FROM i a JOIN i b ON a.receipt_id = b.receipt_id AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, CAST(a.n AS BIGINT) AS n_a, CAST(b.n AS BIGINT) AS n_b, CAST(p.n AS BIGINT) AS n_both,
       p.n / t.n AS support, p.n / a.n AS confidence_ab, p.n / b.n AS confidence_ba,
       CAST(p.n AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN s a ON a.sku = sku_a JOIN s b ON b.sku = sku_b, t
"""
