"""The whole analysis of the sales that raw export files hold.

The parsed lines are written as a sale-line table of their own, so every job of
the analysis runs on them unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.plans import exploration, hypotheses, prepare, run, series
from salestats.plans.ingest import COUNTS, SALES, load_exports, loaded
from salestats.session import scratch_path
from salestats.sources import exports
from salestats.sources.tables import SALE_COLUMNS, export_files, export_lines, table_path

log = logging.getLogger(__name__)

#: Each test's job with the columns of its statistic and verdict.
TESTS = {
    "app_vs_web_amount": (hypotheses.app_vs_web_amount, "u", "p_value", "reject"),
    "discount_units_effect": (hypotheses.discount_units_effect, "slope", "slope_p_value", "reject"),
    "senior_amount_comparison": (hypotheses.senior_amount_comparison, "u", "p_value", "reject"),
    "store_amount_kruskal": (hypotheses.store_amount_kruskal, "h", "p_value", "reject"),
    "loyalty_discount_correlation": (hypotheses.loyalty_discount_correlation, "rho", "p_value", "reject"),
    "channel_store_chi_square": (exploration.channel_store_chi_square, "chi2", "p_value", None),
    "amount_anova_by_channel": (hypotheses.amount_anova_by_channel, "h_stat", "h_p_value", "reject"),
    "adf_test": (series.adf_test, "adf_stat", "p_value", "is_stationary"),
    "kpss_test": (series.kpss_test, "kpss_stat", "p_value", "is_stationary"),
}
STAGES = ("preparation", "exploration", "hypotheses", "regression", "daily_series", "store_profiles")


def verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistic, p-value and verdict of every test; nulls where there are too few rows."""
    found = []
    for test, (job, statistic, p_value, verdict) in TESTS.items():
        row = job(spark, base_dir).select(
            F.col(statistic).alias("s"), F.col(p_value).alias("p"),
            (F.col(verdict) if verdict else F.col(p_value) < hypotheses.ALPHA).alias("v")).first()
        enough = row is not None and row.s is not None and row.p is not None
        found.append((test, row.s, row.p, row.v) if enough else (test, None, None, None))
    return spark.createDataFrame(found, "test string, statistic double, p_value double, verdict boolean")


def analyse_exports(files: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load, prepare and test the sales of export files; every result is written under ``out_dir``.

    ``header_conformance`` and ``export_load_audit`` tell what the files lacked and how many
    lines were read and discarded; ``metrics`` holds the numbers of each stage that
    finished, also when a later one fails.
    """
    spark = lines.sparkSession
    load_exports(files, lines, out_dir)
    read = loaded(spark, out_dir, COUNTS).agg(*[F.sum(c).alias(c) for c in ("lines_read", "lines_valid")]).first()
    log.info("%s lines read, %s valid, %s discarded", read.lines_read, read.lines_valid,
             (read.lines_read or 0) - (read.lines_valid or 0))
    exports.header_conformance(files, lines).write.parquet(f"{out_dir}/header_conformance")
    headers = spark.read.parquet(f"{out_dir}/header_conformance")
    for name, n in headers.select(F.explode("missing_columns").alias("c")).groupBy("c").count().collect():
        log.warning("%s files lack the column %s", n, name)

    # A sale that several files or lines repeat counts once.
    columns = [name for name, _ in SALE_COLUMNS]
    sales = loaded(spark, out_dir, SALES).groupBy(*columns).agg(
        F.min(F.struct("file_id", "line_no")).alias("first")).select("first.*", *columns)
    exports.as_ticket_lines(sales, F.lit("1970-01-01 00:00:00")).write.parquet(table_path(out_dir, "ticket_lines"))
    prepare.prepared_sales(spark, out_dir).write.parquet(f"{out_dir}/prepared_sales")
    run.write_metrics(spark, out_dir, f"{out_dir}/metrics", STAGES)
    verdicts(spark, out_dir).write.parquet(f"{out_dir}/verdicts")
    return spark.read.parquet(f"{out_dir}/verdicts")


def export_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test's verdict on the sales of the raw export files, in a new run folder."""
    return analyse_exports(export_files(spark, base_dir), export_lines(spark, base_dir),
                           scratch_path(spark, "export-run"))
