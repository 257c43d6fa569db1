"""Secrets in texts: broad candidate patterns, then a random forest that drops false positives.

The forest sees the candidate's length, character mix and transitions, how much
of it dictionary words cover, the path it comes from and the words around it.
Everything on the way is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.tables import documents
from salestats.llm.trees import forest_probability
from salestats.session import stored

#: Labelled findings that the forest is fitted on at most.
MOST_FINDINGS = 20_000
THRESHOLD = 0.5
MASK = "[SECRET]"

#: Long runs of key characters with a digit, values assigned to a telling name, and passwords in addresses.
#: The first group is what leads to the value, the second the value.
LONG_RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,40}[0-9])()([A-Za-z0-9_+/-]{12,}+)"
ASSIGNED = (r"(?i)((?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?)"
            r"([^\s\"']{6,})")
IN_ADDRESS = r"(://[^\s:/@]{1,32}:)([^\s:/@]{6,})(?=@)"
CONTEXT = 40
TELLING = r"(?i)(passw|passphrase|pwd|secret|token|key|auth|credential|bearer|://[^\s:/@]{1,32}:$)"
HARMLESS = r"(?i)(sha-?[0-9]|md5|checksum|digest|commit|hash|uuid|etag|example|order|card|phone|isbn)"
#: Forms that issuers fix: cloud access keys, personal access tokens, chat tokens, signed tokens.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]{10,})"
#: Common parts of names and placeholders.
DICTIONARY = ("password example sample test user admin name file path data table index value config default version "
              "release image number session account change secret token client server local remote public "
              "private string object class method update create delete the and for with from this that").split()

FEATURES = ["size", "digits", "upper", "lower", "symbols", "changes", "vowels", "variety", "covered", "test_path",
            "telling", "harmless", "assigned"]


def _share(candidate: Column, pattern: str) -> Column:
    return F.regexp_count(candidate, F.lit(pattern)) / F.length(candidate)


def features(candidate: Column, before: Column, path: Column) -> Column:
    """Numbers that the forest judges a candidate by."""
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z]{2})"
    words = F.regexp_replace(F.lower(candidate), "|".join(DICTIONARY), "")
    flags = {"test_path": F.coalesce(path, F.lit("")).rlike(r"(?i)(test|example|sample|doc|fixture)"),
             "telling": before.rlike(TELLING), "harmless": before.rlike(HARMLESS),
             "assigned": before.rlike(r"[=:]\s*[\"']?$")}
    columns = {
        "size": F.length(candidate).cast("double"), "digits": _share(candidate, "[0-9]"),
        "upper": _share(candidate, "[A-Z]"), "lower": _share(candidate, "[a-z]"),
        "symbols": _share(candidate, "[^A-Za-z0-9]"), "changes": _share(candidate, changes),
        "vowels": _share(candidate, "(?i)[aeiou]"),
        "variety": F.size(F.array_distinct(F.split(candidate, ""))) / F.length(candidate),
        "covered": 1 - F.length(words) / F.length(candidate)} | {k: v.cast("double") for k, v in flags.items()}
    return F.struct(*(columns[name].alias(name) for name in FEATURES))


def candidates(text: Column, path: Column) -> Column:
    """Every place of a candidate in a text: its value, the words before it and its features.

    The words before it reach back to the candidate before at most, so one pass
    over the text finds them all, however many there are.  The control
    characters 1 and 2 count as spaces.
    """
    text = F.translate(F.coalesce(text, F.lit("")), "\x01\x02", "  ")

    def places(pattern: str) -> Column:
        # Marking the values takes one search of the text; the marks then part it cheaply.
        marked = F.split(F.regexp_replace(text, pattern, "$1\x01$2\x02"), "\x02")
        return F.transform(F.filter(marked, lambda part: part.contains("\x01")), lambda part: F.struct(
            F.substring_index(part, "\x01", -1).alias("value"),
            F.right(F.substring_index(part, "\x01", 1), F.lit(CONTEXT)).alias("before")))

    found = F.concat(*(places(pattern) for pattern in (LONG_RUN, ASSIGNED, IN_ADDRESS)))
    return F.transform(found, lambda c: F.struct(c["value"].alias("value"), c["before"].alias("before"),
                                                 features(c["value"], c["before"], path).alias("f")))


def labelled_findings(docs: DataFrame, most: int = MOST_FINDINGS) -> DataFrame:
    """Candidates of the documents whose label is beyond doubt (columns value, before, path, label).

    Issued key forms and mixed values assigned to a telling name are secrets;
    numbers, and long runs with no telling word before them, are not.  Each
    secret also appears once without its surroundings, and once as a checksum
    that is none if it has that form, so the forest weighs both sides.
    """
    found = docs.select(F.explode(candidates(F.col("text"), F.col("source"))).alias("c"), F.col("source").alias("path"))
    rows = found.select("c.value", "c.before", "path").withColumn("label", F.expr(
        "case when value rlike '^[0-9/+-]+$' then 0.0 end"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    telling = F.col("before").rlike(TELLING) & F.col("before").rlike(r"[=:]\s*[\"']?$")
    rows = rows.withColumn("label", F.coalesce("label", F.when(
        F.col("value").rlike(ISSUED) | (mixed & telling), 1.0), F.when(~F.col("before").rlike(TELLING), 0.0)))
    rows = rows.where("label is not null").dropDuplicates(["value"]).orderBy(F.xxhash64("value"), "value").limit(most)
    checksum = F.when(F.col("value").rlike("^[0-9a-f]{16,}$"), F.lit(0.0)).otherwise(F.col("label"))
    variants = F.array(
        F.struct(F.col("before"), F.col("label")), F.struct(F.lit("").alias("before"), F.col("label")),
        F.struct(F.lit("sha1 checksum ").alias("before"), checksum.alias("label")))
    return rows.select("value", "path", F.explode(F.when(F.col("label") == 1, variants).otherwise(
        F.array(F.struct("before", "label")))).alias("v")).select("value", "v.before", "path", "v.label")


def secret_probability(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 5) -> str | None:
    """Fit the forest; an SQL expression over ``c.f`` for a candidate ``c``, or None without both labels."""
    rows = stored(findings.select(features(F.col("value"), F.col("before"), F.col("path")).alias("f"), "label")
                  .select("f.*", "label"), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=2).fit(vectors)
    return forest_probability(model, [f"c.f.{name}" for name in FEATURES])


def with_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``secrets``, the array of distinct values that are a secret in some place of the text.

    ``findings`` are labelled candidates (value, before, path, label); without
    them the documents' own unmistakable candidates are taken.  If those have
    only one label, issued key forms alone count as secrets.  ``docs`` needs
    text and source; a null text has no secrets; all rows and columns stay.
    """
    probability = secret_probability(labelled_findings(docs) if findings is None else findings)
    chosen = f"c.value rlike '{ISSUED}'" if probability is None else f"{probability} >= {threshold}D"
    found = docs.withColumn("secrets", candidates(F.col("text"), F.col("source")))
    return found.withColumn("secrets", F.expr(
        f"array_distinct(transform(filter(secrets, c -> {chosen}), c -> c.value))"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document."""
    return with_secrets(documents(spark, base_dir)).select("doc_id", F.size("secrets").alias("n_secrets"), "secrets")


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace every occurrence of a secret in the texts; ``n_chars`` follows, other columns stay."""
    longest_first = F.expr("array_sort(secrets, (a, b) -> length(b) - length(a))")
    masked = F.aggregate(longest_first, F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    found = with_secrets(docs).withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
