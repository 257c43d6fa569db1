"""Preparation of the sale-line table, and the cleaning jobs built from it.

Order of the steps, each a DataFrame transformation:

1. keep lines with units > 0 and amount > 0;
2. keep one of each set of equal rows;
3. trim Unicode white space from the channel and upper-case it;
4. fill null discounts with the median discount of the rows so far;
5. drop rows without a birth date;
6. derive amount_per_unit, age and purchase_frequency;
7. flag amount or discount outliers by Tukey's fences;
8. add z-scores of the six measures.

Every statistic needed by a later step (median, fences, means) is a small
aggregate whose few numbers are collected and applied as literals; rows
never pass through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestats.operators import cleaning, derive
from salestats.operators.ranks import column_quantiles, distinct_bound
from salestats.session import scratch_path, stored, stored_parts
from salestats.sources.tables import TICKET_LINE_COLUMNS, TICKET_LINE_COPY_KEY, table_version, ticket_lines

OUTLIER_COLUMNS = ("amount", "discount")


def clean_sales(lines: DataFrame) -> DataFrame:
    """Steps 1 to 3: valid, distinct lines with a canonical channel code."""
    return cleaning.normalize_category(cleaning.dedup_rows(cleaning.valid_rows(lines)))


def treat_missing(cleaned: DataFrame) -> DataFrame:
    """Steps 4 and 5: median-filled discount, rows without birth date dropped."""
    return cleaning.drop_missing(cleaning.impute_median(cleaned, "discount"), ["birth_date"])


def add_derived(rows: DataFrame, few_customers: bool = False) -> DataFrame:
    """Step 6: amount per unit, age at the sale and the customer's line count."""
    out = derive.with_amount_per_unit(rows)
    out = derive.with_age(out)
    return derive.with_purchase_frequency(out, few_customers=few_customers)


@dataclass
class Prepared:
    """The prepared table with the small side tables of its statistics."""

    table: DataFrame
    fences: DataFrame
    scaling: DataFrame


def small_table(df: DataFrame) -> DataFrame:
    """Collect a result of bounded size (a few rows) into a local DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


#: Customers whose line counts are sent to every executor at a time.
CUSTOMERS_PER_SLICE = 1_000_000
#: Part of the customers that a stored line belongs to, from 0.
SLICE = "customer_slice"


def stored_in_slices(lines: DataFrame, customers: int, purpose: str) -> tuple[DataFrame, int]:
    """Store lines in slices that each hold all lines of their customers, and tell how many slices.

    A slice's customers are few enough for their counts to be sent to the lines, so
    whole lines need not be shuffled to meet them.
    """
    slices = max(1, -(-customers // CUSTOMERS_PER_SLICE))
    if slices == 1:
        return stored(lines.withColumn(SLICE, F.lit(0)), purpose), slices
    sliced = lines.withColumn(SLICE, F.pmod(F.xxhash64("customer_id"), F.lit(slices)).cast("int"))
    # One open file per slice spares each task from sorting its lines, which takes memory for all of them.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = lines.sparkSession.conf.get(writers)
    lines.sparkSession.conf.set(writers, slices + 1)
    try:
        return stored_parts([sliced], purpose, partition_by=[SLICE]), slices
    finally:
        lines.sparkSession.conf.set(writers, before)


def prepare_sales(lines: DataFrame, persist: bool = True) -> Prepared:
    """Run steps 1 to 8 on raw ticket lines."""
    distinct = cleaning.dedup_rows(cleaning.valid_rows(lines))
    return prepare_distinct(stored(distinct, "distinct-lines") if persist else distinct, persist)


def prepare_distinct(distinct: DataFrame, persist: bool = True, slices: int = 0) -> Prepared:
    """Run steps 3 to 8 on valid distinct lines, which may come in ``slices`` (:func:`stored_in_slices`).

    The median, fences and scaling numbers are computed by separate small
    jobs over the stored intermediate table and applied as literals, which
    keeps every plan short.
    """
    treated = treat_missing(cleaning.normalize_category(distinct))
    if slices:
        base = stored_parts([add_derived(treated.where(F.col(SLICE) == i).drop(SLICE), few_customers=True)
                             for i in range(slices)], "derived-lines")
    else:
        base = add_derived(treated)
        if persist:
            # Fences, medians and means each read a few columns of this table.
            base = stored(base, "derived-lines")
    # Quartiles for the fences and medians for the scaling, from one aggregate.
    # Rows are not removed by flagging, so both come from the same rows.
    spec = {c: [0.5] for c in derive.MEASURES}
    for c in OUTLIER_COLUMNS:
        spec[c] = [0.25, 0.5, 0.75]
    q = column_quantiles(base, spec)
    quartiles = {c: (q[c][0], q[c][2]) for c in OUTLIER_COLUMNS}
    bounds = {}
    for c, (q1, q3) in quartiles.items():
        bounds[c] = (None, None) if q1 is None or q3 is None else (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    flagged = derive.flag_outliers(base, OUTLIER_COLUMNS, bounds=bounds)
    medians = {c: (q[c][1] if c in OUTLIER_COLUMNS else q[c][0]) for c in derive.MEASURES}
    values = derive.standardize_values(flagged, derive.MEASURES, medians)
    table = derive.add_z_scores(flagged, values)
    spark = base.sparkSession
    fences = derive.fences_from(quartiles, spark)
    scaling = spark.createDataFrame(
        [(v["measure"], v["median"], v["mean"], v["std"], v["scale"]) for v in values],
        "measure string, median double, mean double, std double, scale double")
    return Prepared(table=table, fences=fences, scaling=scaling)


PREPARED_COLUMNS = (["line_id", "loaded_at"]
                    + [c for c in TICKET_LINE_COLUMNS if c not in ("line_id", "loaded_at")]
                    + ["amount_per_unit", "age", "purchase_frequency", "is_outlier"]
                    + [f"{m}_z" for m in derive.MEASURES])

_DISTINCT_CACHE: dict[tuple[int, str], tuple[tuple, DataFrame, int]] = {}
_PREPARED_CACHE: dict[tuple[int, str], tuple[tuple, Prepared]] = {}


def still_stored(df: DataFrame) -> bool:
    """Whether the files behind a stored table are where they were written."""
    try:
        for file in df.inputFiles()[:1]:
            df.sparkSession.read.schema("line_id long").parquet(file)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _sliced_valid_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """Valid distinct lines as :func:`stored_in_slices` leaves them.

    They are stored once and reused in a session until the table's files change,
    so no later step tells copies apart again.
    """
    key, version = (id(spark), base_dir), table_version(spark, base_dir, "ticket_lines")
    known = _DISTINCT_CACHE.get(key)
    if known is None or known[0] != version or not still_stored(known[1]):
        valid = cleaning.valid_rows(ticket_lines(spark, base_dir))
        lines = cleaning.distinct_rows(valid, TICKET_LINE_COPY_KEY)
        _DISTINCT_CACHE[key] = (version, *stored_in_slices(lines, distinct_bound(valid, "customer_id"), "distinct-lines"))
    return _DISTINCT_CACHE[key][1:]


def distinct_valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines, one per set of equal rows, columns as loaded."""
    return _sliced_valid_lines(spark, base_dir)[0].drop(SLICE)


def prepared(spark: SparkSession, base_dir: str) -> Prepared:
    """The prepared sales of ``base_dir``, reused in a session until the table's files change.

    The analysis stages all start from this table, as the whole-run pipeline
    does.  It is stored by columns, so a stage reads only those it needs and no
    executor has to keep the table in memory.
    """
    key, version = (id(spark), base_dir), table_version(spark, base_dir, "ticket_lines")
    known = _PREPARED_CACHE.get(key)
    if known is None or known[0] != version or not still_stored(known[1].table):
        lines, slices = _sliced_valid_lines(spark, base_dir)
        prep = prepare_distinct(lines, slices=slices)
        _PREPARED_CACHE[key] = (version, Prepared(prep.table.select(*PREPARED_COLUMNS), prep.fences, prep.scaling))
    return _PREPARED_CACHE[key][1]


def prepared_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared(spark, base_dir).table


# ---------------------------------------------------------------------------
# Jobs over one base folder: each takes (spark, base_dir) and returns a DataFrame.


def preparation_tables(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame]]:
    """The prepared sales and the report on them, as named tables.

    The report says how many rows each cleaning step removed, which values were
    missing and how they were treated, and the outlier fences with their counts.
    """
    return [("prepared_sales", prepared_sales(spark, base_dir)), ("cleaning_steps", cleaning_steps(spark, base_dir)),
            ("missing_values", missing_values(spark, base_dir)), ("outliers", outlier_report(spark, base_dir))]


def prepare_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared sale lines, written with their preparation report to a new folder."""
    out_dir = scratch_path(spark, "preparation")
    for name, df in preparation_tables(spark, base_dir):
        df.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/prepared_sales")


def valid_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines with positive units and amount, repeated rows kept."""
    return cleaning.valid_rows(ticket_lines(spark, base_dir))


def line_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per set of equal sale lines with the number of copies."""
    return cleaning.count_copies(ticket_lines(spark, base_dir))


def channel_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw channel spelling with its canonical code and row count."""
    return cleaning.channel_mapping(ticket_lines(spark, base_dir))


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the valid distinct lines, the treatment, and nulls after it."""
    rows = distinct_valid_lines(spark, base_dir)
    before = cleaning.null_counts(rows, TICKET_LINE_COLUMNS)
    after = cleaning.null_counts(treat_missing(rows), TICKET_LINE_COLUMNS).withColumnRenamed(
        "n_missing", "n_after")
    treatment = (F.when(F.col("column_name") == "discount", F.lit("median"))
                 .when(F.col("column_name") == "birth_date", F.lit("drop_rows"))
                 .otherwise(F.lit("none")))
    return (before.join(after, on="column_name")
            .select("column_name", F.col("n_missing").cast("bigint"), treatment.alias("treatment"),
                    F.col("n_after").cast("bigint")))


def missing_at_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mann-Whitney check of whether discount and birth date go missing at random.

    As in the preparation, missing discounts are filled before birth dates are looked at.
    """
    rows = distinct_valid_lines(spark, base_dir)
    targets = {"discount": ["amount", "units"], "birth_date": ["amount", "units", "discount"]}
    return cleaning.missingness_test(rows, targets, filled={"discount": cleaning.median_value(rows, "discount")})


def discount_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid distinct line's discount after median filling, flagged when filled."""
    rows = distinct_valid_lines(spark, base_dir)
    return cleaning.impute_median(rows, "discount", flag_col="imputed").select(
        "line_id", "loaded_at", "discount", "imputed")


def lines_with_birth_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid distinct lines that have a birth date, columns unchanged.

    The run reports ``rows_dropped`` as an observed metric, "missing_birth_date".
    """
    lines = distinct_valid_lines(spark, base_dir).observe(
        "missing_birth_date", F.count_if(F.col("birth_date").isNull()).alias("rows_dropped"))
    return cleaning.drop_missing(lines, ["birth_date"])


def _distinct_projection(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    # Copies share the copy key, so distinct (key, columns) rows are the distinct lines.
    return cleaning.dedup_rows(ticket_lines(spark, base_dir).select(*TICKET_LINE_COPY_KEY, *columns))


def amount_per_unit_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """amount / units for every distinct line of the table."""
    rows = _distinct_projection(spark, base_dir, ["units", "amount"])
    return derive.with_amount_per_unit(rows).select("line_id", "loaded_at", "amount_per_unit")


def age_at_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer's age at the sale for every distinct line of the table."""
    rows = _distinct_projection(spark, base_dir, ["sold_at", "birth_date"])
    return derive.with_age(rows).select("line_id", "loaded_at", "age")


def customer_purchase_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count with a sale time per customer, over the treated lines."""
    rows = cleaning.drop_missing(distinct_valid_lines(spark, base_dir), ["birth_date"])
    return derive.customer_frequency(rows).select(
        "customer_id", F.col("purchase_frequency").cast("bigint"))


def outlier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount, discount and combined outlier flags of each prepared line."""
    prep = prepared(spark, base_dir)
    return derive.flag_outliers(prep.table.drop("is_outlier"), OUTLIER_COLUMNS, fences=prep.fences,
                                per_column_flags=True).select(
        "line_id", "loaded_at", "amount_outlier", "discount_outlier", "is_outlier")


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fences and outlier counts for amount and discount, and the flagged total."""
    prep = prepared(spark, base_dir)
    flags = derive.flag_outliers(prep.table.drop("is_outlier"), OUTLIER_COLUMNS,
                                 fences=prep.fences, per_column_flags=True)
    counts = flags.agg(F.count(F.lit(1)).alias("_n"),
                       F.count_if("amount_outlier").alias("amount"),
                       F.count_if("discount_outlier").alias("discount"),
                       F.count_if("is_outlier").alias("any"))
    long = counts.selectExpr("_n", "stack(3, 'amount', amount, 'discount', discount, 'any', `any`)"
                             " as (measure, n_outliers)")
    out = long.join(F.broadcast(prep.fences), on="measure", how="left")
    return out.select("measure", "q1", "q3", "lower_fence", "upper_fence",
                      F.col("n_outliers").cast("bigint"),
                      F.try_divide(F.lit(100.0) * F.col("n_outliers"), F.col("_n")).alias("pct_outliers"))


def scaling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, mean, population std and scale used to z-score each measure."""
    return prepared(spark, base_dir).scaling.select("measure", "median", "mean", "std", "scale")


def cleaning_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in and out of each cleaning step."""
    lines = ticket_lines(spark, base_dir)
    valid = cleaning.valid_rows(lines)
    distinct = distinct_valid_lines(spark, base_dir)
    kept = cleaning.drop_missing(distinct, ["birth_date"])
    counts = [("loaded", lines), ("valid_rows", valid), ("dedup_rows", distinct),
              ("drop_missing_birth_date", kept)]
    parts = [df.agg(F.count(F.lit(1)).alias("rows_out")).withColumn("step", F.lit(name))
             .withColumn("order", F.lit(i)) for i, (name, df) in enumerate(counts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy("order")
    return (out.withColumn("rows_in", F.lag("rows_out").over(w))
            .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
            .select("order", "step", "rows_in", "rows_out", "removed"))


def report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the preparation did, as rows of section, subject, metric and value."""
    def rows(df: DataFrame, section: str, subject: str, metrics: dict[str, str]) -> DataFrame:
        stacked = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                            for name, c in metrics.items()])
        return df.select(F.lit(section).alias("section"), F.col(subject).alias("subject"), F.inline(stacked))

    names = F.create_map(*[F.lit(x) for x in ("loaded", "loaded", "valid_rows", "valid", "dedup_rows", "distinct",
                                              "drop_missing_birth_date", "prepared")])
    steps = cleaning_steps(spark, base_dir).withColumn("step", names[F.col("step")])
    treated = F.col("column_name").isin("discount", "birth_date")
    verdicts = missing_at_random(spark, base_dir).groupBy("target").agg(F.first("mcar").cast("int").alias("mcar"))
    channels = prepared_sales(spark, base_dir).where(F.col("channel").isNotNull()).groupBy("channel").count()
    outliers, any_of = outlier_report(spark, base_dir), F.col("measure") == "any"
    fences = {"lower_fence": "lower_fence", "upper_fence": "upper_fence", "n_outliers": "n_outliers"}
    parts = [rows(steps, "rows", "step", {"n": "rows_out"}),
             rows(missing_values(spark, base_dir).where(treated), "missing", "column_name", {"n_missing": "n_missing"}),
             rows(verdicts, "missing", "target", {"mcar": "mcar"}),
             rows(channels, "channels", "channel", {"n": "count"}),
             rows(outliers.where(~any_of), "outliers", "measure", fences),
             rows(outliers.where(any_of), "outliers", "measure",
                  {"n_outliers": "n_outliers", "pct_outliers": "pct_outliers"}),
             rows(scaling_stats(spark, base_dir), "scaling", "measure",
                  {"median": "median", "mean": "mean", "scale": "scale"})]
    return reduce(DataFrame.unionByName, parts)


def preparation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report on one preparation, written next to the prepared table that it describes."""
    out_dir = scratch_path(spark, "preparation-report")
    for name, df in (("prepared_sales", prepared_sales(spark, base_dir)), ("report", report_rows(spark, base_dir))):
        df.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/report")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names),
# stating independently what the jobs above return.

# Unicode white space as trimmed from channel codes, in RE2 syntax.
UNICODE_SPACE_RE2 = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

VALID_ROWS_SQL = "SELECT * FROM ticket_lines WHERE units > 0 AND amount > 0"

LINE_COPIES_SQL = """
SELECT line_id, sold_at, channel, sku, product, units, discount, amount, receipt_id, store_id,
       customer_id, national_id, first_names, last_names, birth_date, gender, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM ticket_lines GROUP BY ALL
"""

CHANNEL_SPELLINGS_SQL = f"""
SELECT channel AS raw_channel,
       upper(regexp_replace(channel, '^{UNICODE_SPACE_RE2}+|{UNICODE_SPACE_RE2}+$', '', 'g')) AS channel,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ticket_lines GROUP BY 1
"""

DISTINCT_VALID_SQL = "SELECT DISTINCT * FROM ticket_lines WHERE units > 0 AND amount > 0"

# Prepared rows without their derived columns: distinct valid lines, canonical
# channel, median-filled discount, birth date present.
PREPARED_ROWS_SQL = f"""
WITH v AS ({DISTINCT_VALID_SQL}),
m AS (SELECT quantile_cont(discount, 0.5) AS med FROM v)
SELECT v.* REPLACE (
         upper(regexp_replace(channel, '^{UNICODE_SPACE_RE2}+|{UNICODE_SPACE_RE2}+$', '', 'g')) AS channel,
         coalesce(discount, m.med) AS discount)
FROM v, m WHERE birth_date IS NOT NULL
"""

AMOUNT_PER_UNIT_SQL = """
SELECT line_id, loaded_at, CASE WHEN units > 0 THEN amount / units END AS amount_per_unit
FROM (SELECT DISTINCT * FROM ticket_lines)
"""

AGE_AT_SALE_SQL = """
WITH d AS (
  SELECT line_id, loaded_at,
         round_even(date_diff('day', birth_date, CAST(sold_at AS DATE)) / 365.25 * 10.0, 0) / 10.0 AS a
  FROM (SELECT DISTINCT * FROM ticket_lines))
SELECT line_id, loaded_at, CASE WHEN a BETWEEN 0 AND 120 THEN a END AS age FROM d
"""

DISCOUNT_IMPUTATION_SQL = f"""
WITH v AS ({DISTINCT_VALID_SQL}), m AS (SELECT quantile_cont(discount, 0.5) AS med FROM v)
SELECT line_id, loaded_at, coalesce(discount, m.med) AS discount, discount IS NULL AS imputed FROM v, m
"""

LINES_WITH_BIRTH_DATE_SQL = f"SELECT * FROM ({DISTINCT_VALID_SQL}) WHERE birth_date IS NOT NULL"

PURCHASE_FREQUENCY_SQL = f"""
SELECT customer_id, CAST(count(sold_at) AS BIGINT) AS purchase_frequency
FROM ({LINES_WITH_BIRTH_DATE_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1
"""

OUTLIER_SUMMARY_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
q AS (SELECT quantile_cont(amount, 0.25) AS a1, quantile_cont(amount, 0.75) AS a3,
             quantile_cont(discount, 0.25) AS d1, quantile_cont(discount, 0.75) AS d3,
             count(*) AS n FROM p),
f AS (SELECT *, a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS ahi,
                d1 - 1.5 * (d3 - d1) AS dlo, d3 + 1.5 * (d3 - d1) AS dhi FROM q),
c AS (SELECT count(*) FILTER (WHERE amount < alo OR amount > ahi) AS na,
             count(*) FILTER (WHERE discount < dlo OR discount > dhi) AS nd,
             count(*) FILTER (WHERE amount < alo OR amount > ahi OR discount < dlo OR discount > dhi) AS nany
      FROM p, f)
SELECT 'amount' AS measure, a1 AS q1, a3 AS q3, alo AS lower_fence, ahi AS upper_fence,
       CAST(na AS BIGINT) AS n_outliers, 100.0 * na / n AS pct_outliers FROM f, c
UNION ALL
SELECT 'discount', d1, d3, dlo, dhi, CAST(nd AS BIGINT), 100.0 * nd / n FROM f, c
UNION ALL
SELECT 'any', NULL, NULL, NULL, NULL, CAST(nany AS BIGINT), 100.0 * nany / n FROM f, c
"""

# Prepared rows with their derived columns (amount per unit, age, purchase frequency).
PREPARED_DERIVED_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
f AS (SELECT customer_id, count(sold_at) AS purchase_frequency FROM p
      WHERE customer_id IS NOT NULL GROUP BY 1),
a AS (SELECT *, round_even(date_diff('day', birth_date, CAST(sold_at AS DATE)) / 365.25 * 10.0, 0) / 10.0
                AS _age FROM p)
SELECT a.* EXCLUDE (_age), CASE WHEN units > 0 THEN amount / units END AS amount_per_unit,
       CASE WHEN _age BETWEEN 0 AND 120 THEN _age END AS age, f.purchase_frequency
FROM a LEFT JOIN f USING (customer_id)
"""

# Reference SQL (DuckDB) for the scaling statistics of the six measures.
SCALING_STATS_SQL = f"""
WITH d AS ({PREPARED_DERIVED_SQL}),
l AS (SELECT 'units' AS measure, CAST(units AS DOUBLE) AS value FROM d
      UNION ALL SELECT 'discount', discount FROM d
      UNION ALL SELECT 'amount', amount FROM d
      UNION ALL SELECT 'amount_per_unit', amount_per_unit FROM d
      UNION ALL SELECT 'age', age FROM d
      UNION ALL SELECT 'purchase_frequency', CAST(purchase_frequency AS DOUBLE) FROM d),
m AS (SELECT measure, quantile_cont(value, 0.5) AS median FROM l GROUP BY 1),
s AS (SELECT measure, median, avg(coalesce(value, median)) AS mean,
             stddev_pop(coalesce(value, median)) AS std
      FROM l JOIN m USING (measure) GROUP BY measure, median)
SELECT measure, median, mean, std, CASE WHEN std = 0 OR std IS NULL THEN 1.0 ELSE std END AS scale FROM s
"""

# Reference SQL (DuckDB) for the missing-value report, one branch per column.
MISSING_VALUES_SQL = "WITH v AS ({v}), t AS ({t})\n".format(
    v=DISTINCT_VALID_SQL,
    t=f"SELECT * REPLACE (coalesce(discount, (SELECT quantile_cont(discount, 0.5) FROM ({DISTINCT_VALID_SQL})))"
      f" AS discount) FROM ({DISTINCT_VALID_SQL}) WHERE birth_date IS NOT NULL") + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST((SELECT count(*) - count({c}) FROM v) AS BIGINT) AS n_missing, "
    f"'{'median' if c == 'discount' else 'drop_rows' if c == 'birth_date' else 'none'}' AS treatment, "
    f"CAST((SELECT count(*) - count({c}) FROM t) AS BIGINT) AS n_after"
    for c in TICKET_LINE_COLUMNS)

# Reference SQL (DuckDB) for the outlier flags of the prepared lines.
OUTLIER_FLAGS_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
q AS (SELECT quantile_cont(amount, 0.25) AS a1, quantile_cont(amount, 0.75) AS a3,
             quantile_cont(discount, 0.25) AS d1, quantile_cont(discount, 0.75) AS d3 FROM p)
SELECT line_id, loaded_at,
       coalesce(amount < a1 - 1.5 * (a3 - a1) OR amount > a3 + 1.5 * (a3 - a1), false) AS amount_outlier,
       coalesce(discount < d1 - 1.5 * (d3 - d1) OR discount > d3 + 1.5 * (d3 - d1), false) AS discount_outlier,
       amount_outlier OR discount_outlier AS is_outlier
FROM p, q
"""
