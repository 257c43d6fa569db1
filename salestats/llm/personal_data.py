"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns with checks (octets, Luhn, digit counts) give spans that always
count.  High-recall generators propose more: spaced-out or written-out mail
addresses, phone numbers without country code, cards with unusual separators,
defanged IP addresses.  Their spans overlap freely; gradient-boosted trees
judge each by format and context, and each kind has its own threshold,
calibrated for precision on examples kept apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.tables import documents
from salestats.llm.trees import boosted_probability
from salestats.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Documents whose text surrounds the examples that the trees are fitted on.
MOST_EXAMPLES = 3000
LEAST_PRECISION = 0.98

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )", r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_ANY_AT = re.compile(rf"(?i){_AT}")
_LOOSE = {
    "email": re.compile(rf"(?i)(?<![\w.+-])[a-z0-9][\w.+-]{{0,63}}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{2,63}}){{1,4}}(?![\w-])"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}){3}(?![\w.]*[0-9])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./_-]?[0-9]{2,6}){2,4}(?!\w)"),
    "phone": re.compile(r"(?<![\w.+@-])(?:00[0-9]{1,3}[ .-]?)?\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![\w@-])"),
}
_CUES = {
    "email": re.compile(r"(?i)(mail|contact|write|reach|address)"), "ip": re.compile(r"(?i)\b(ip|host|server|address|from)\b"),
    "card": re.compile(r"(?i)(card|visa|master|amex|credit|payment)"), "phone": re.compile(r"(?i)(phone|tel|call|fax|mobile|dial|cell)"),
}
FEATURES = ["kind", "size", "digits", "groups", "shortest", "longest", "spaces", "dots", "dashes", "brackets", "slashes",
            "checksum", "octets", "year", "cue", "at_word", "ending", "leading_zero"]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of all spans that the strict patterns and checks accept."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for number, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = _digits(m[0])
                if low <= len(digits) <= high and (number == 3 or _luhn(digits)):
                    spans.append((m.start(), number, m.end()))
    return sorted(spans)


def candidate_features(text: str, kind: int, start: int, end: int) -> list[float]:
    value, before = text[start:end], text[max(0, start - 40):start]
    groups, digits = re.findall("[0-9]+", value), _digits(value)
    sizes = [len(g) for g in groups] or [0]
    return [float(x) for x in (
        kind, end - start, len(digits), len(groups), min(sizes), max(sizes), value.count(" "), value.count("."),
        value.count("-"), sum(map(value.count, "()[]")), value.count("/"), len(digits) > 11 and _luhn(digits),
        len(groups) == 4 and all(int(g[:9]) < 256 for g in groups), any(len(g) == 4 and g[:2] in ("19", "20") for g in groups),
        bool(_CUES[KINDS[kind]].search(before)), bool(re.search(r"(?i)[\[( ]at[\]) ]", value)),
        len(re.split(r"[^A-Za-z]", value)[-1]), digits[:1] == "0")]


def candidates(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that the generators propose, without those that touch a strict span.  They may overlap."""
    found, numbers = [], bool(_DIGIT.search(text))
    for kind, name in enumerate(KINDS):
        if numbers if kind else _ANY_AT.search(text):
            found += [(m.start(), kind, m.end()) for m in _LOOSE[name].finditer(text)]
    return [c for c in found if not any(c[0] < end and start < c[2] for start, _, end in strict)]


def _example(rng: np.random.Generator) -> tuple[int, str, int]:
    """A made-up value: its kind, its text, and whether it is personal data or only looks like it."""
    def number(count: int) -> str:
        return "".join(map(str, rng.integers(0, 10, count)))

    def name() -> str:
        return "".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(3, 9)))

    kind, real = int(rng.integers(0, 4)), int(rng.integers(0, 2))
    if kind == 0:
        at, dot = rng.choice([" (at) ", " [at] ", " at ", " @ ", "(at)"]), rng.choice([" dot ", " (dot) ", "[dot]", "."])
        real_value = f"{name()}{at}{name()}{dot}{rng.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}"
        return kind, real_value if real else f"{name()} at {name()}.{name().capitalize()}", real
    if kind == 1:
        mark = rng.choice(["[.]", "(.)", " . "])
        parts = rng.integers(1, 255 if real else 999, 4)
        return kind, mark.join(map(str, parts)) if real else ". ".join(map(str, parts)), real
    if kind == 2:
        digits = "4" + number(14)
        digits += next(str(d) for d in range(10) if _luhn(digits + str(d)) == bool(real))
        return kind, str(rng.choice([".", "/", "_"] if real else ["", " ", "-", "."])).join(
            digits[k:k + 4] for k in range(0, 16, 4)), real
    a, b, c = number(3), number(3), number(4)
    if real:
        return kind, str(rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0049 {a} {b}{c[:2]}", f"0{a}/{b} {c}"])), real
    year, month, day = rng.integers(1900, 2100), rng.integers(1, 13), rng.integers(1, 29)
    return kind, str(rng.choice([f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + 5}",
                                 f"978-3-{number(2)}-{number(5)}-1", f"{number(2)} {number(3)}", f"{number(2)}-{number(2)}"])), real


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled candidates: made-up values inside real text, and whatever else the generators propose there."""
    for batch in batches:
        rows = []
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            rng = np.random.default_rng(key % (1 << 32))
            words = (text or "").split(" ")[:400]
            for _ in range(8):
                kind, value, real = _example(rng)
                at = int(rng.integers(0, len(words) + 1))
                cue = str(rng.choice(["", "", {0: "mail ", 1: "server ", 2: "card ", 3: "call "}[kind]])) if real else ""
                before = " ".join([*words[max(0, at - 12):at], cue]).rstrip() + " "
                around = before + value + " " + " ".join(words[at:at + 12])
                for start, k, end in candidates(around, []):
                    if start < len(before) + len(value) and len(before) < end:
                        exact = start == len(before) and end == len(before) + len(value)
                        rows.append([float(real and k == kind and exact), *candidate_features(around, k, start, end)])
        columns = np.array(rows).reshape(-1, 1 + len(FEATURES)).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["label", *FEATURES])


def fitted_judge(docs: DataFrame, most: int = MOST_EXAMPLES) -> tuple[str, list[float]]:
    """SQL for the probability of a candidate ``c``, and the threshold of each kind."""
    texts = docs.where("text is not null").select(F.xxhash64("doc_id").alias("key"), F.substring("text", 1, 4000).alias("text"))
    # Keys are chosen first, so that only the chosen texts leave their tasks.
    keys = texts.select("key").orderBy("key").limit(most)
    chosen = texts.join(F.broadcast(keys), "key", "left_semi").orderBy("key").limit(most)
    rows = stored(chosen.mapInArrow(_examples, ", ".join(f"{c} double" for c in ["label", *FEATURES]))
                  .withColumn("apart", F.rand(3) < 0.3), "examples")
    if rows.select("label").distinct().count() < 2:
        return "0D", [1.0] * len(KINDS)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("not apart"))
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=3).fit(vectors)
    held = rows.where("apart").select("kind", "label", F.expr(boosted_probability(model, FEATURES)).alias("p")).toPandas()
    thresholds = []
    for kind in range(len(KINDS)):
        own = held[held["kind"] == kind].sort_values("p", ascending=False)
        precision = own["label"].cumsum() / np.arange(1, len(own) + 1)
        good = own["p"][(precision >= LEAST_PRECISION) & (own["p"] >= 0.5)]
        thresholds.append(float(good.min()) if len(good) else 1.1)
    return boosted_probability(model, [f"c.f.{name}" for name in FEATURES]), thresholds


_SPAN = "start: int, kind: int, `end`: int"
_FOUND = f"strict array<struct<{_SPAN}>>, loose array<struct<{_SPAN}, f: struct<{', '.join(f'{c}: double' for c in FEATURES)}>>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
    loose = pa.list_(pa.struct([*span, ("f", pa.struct([(c, pa.float64()) for c in FEATURES]))]))
    for batch in batches:
        strict, more = [], []
        for text in batch["text"].to_pylist():
            found = strict_spans(text or "")
            strict.append([dict(zip(("start", "kind", "end"), s)) for s in found])
            more.append([{"start": s, "kind": k, "end": e, "f": dict(zip(FEATURES, candidate_features(text, k, s, e)))}
                         for s, k, e in candidates(text or "", found)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(strict, pa.list_(pa.struct(span))), pa.array(more, loose)],
                                         names=["doc_id", "strict", "loose"])


#: SQL for the spans of ``loose`` by falling probability, without those that overlap one kept before.
MOST_PROBABLE = (
    "aggregate(array_sort(transform(loose, c -> struct(-c.p as p, c.start as start, c.kind as kind, c.`end` as `end`))), "
    "cast(array() as array<struct<start: int, kind: int, `end`: int>>), (kept, c) -> "
    "if(exists(kept, k -> k.start < c.`end` and c.start < k.`end`), kept, "
    "concat(kept, array(struct(c.start as start, c.kind as kind, c.`end` as `end`)))))")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data: doc_id, strict and all spans, each by start and then kind.

    A span is (start, kind, end): code points, end exclusive, kind a number in
    ``KINDS``.  Accepted candidates are taken by falling probability, unless they
    overlap one taken before.  A null text has no spans; repeated rows stay; other columns are ignored.
    """
    judge, thresholds = fitted_judge(docs)
    limits = ", ".join(f"{t!r}D" for t in thresholds)
    found = docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_FOUND}")
    scored = found.withColumn("loose", F.expr(
        f"filter(transform(loose, c -> struct(c.start, c.kind, c.`end`, {judge} as p)), "
        f"c -> c.p >= element_at(array({limits}), c.kind + 1))"))
    return scored.select("doc_id", "strict", F.expr(f"array_sort(concat(strict, {MOST_PROBABLE}))").alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document, as counts and written-out spans."""
    names = "array('" + "', '".join(KINDS) + "')"

    def written(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', element_at({names}, s.kind + 1), s.start, s.`end`)), ',')"

    found = personal_data(documents(spark, base_dir))
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.expr(written("strict")).cast("binary"), 256).alias("base_sha256"),
                        F.expr(written("spans")).alias("spans"))
