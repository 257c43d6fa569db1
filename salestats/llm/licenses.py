"""License notices in texts, found by MinHash bands over short overlapping windows.

A window's MinHash in a band is one of its shingles.  If that shingle stands in
a template, the template is compared with the text around the window.  Every
quoted notice of ``WINDOW + STEP - 1`` shingles or more holds a whole window, so
it is always retrieved; one with changed words is retrieved if any band agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.tables import documents

SHINGLE_WORDS, WINDOW, STEP = 3, 2, 1
#: Each band is the smallest shingle hash of a window after a change of bits.
BANDS = (0, 0x5DEECE66D1234567, 0x2545F4914F6CDD1D, 0x1B8735939E3779B9)
LEAST_CONTAINED = 0.8

_HEADER = "under the terms of the GNU {} License as published by the Free Software Foundation, "
_LATER = _HEADER + "either version {} of the License, or (at your option) any later version"
_ONLY = _HEADER + "version {} of the License"
_SHORT_LATER = "under the GNU {} License, version {} or any later version"

#: Usual wordings by SPDX identifier: short notices, file headers and openings of full texts.
NOTICES = {
    "Apache-2.0": ["under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MIT": ["under the MIT License", "under the terms of the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    # Both texts open alike: they are told apart by what follows the second condition.
    "BSD-2-Clause": ["under the BSD 2-Clause License",
                     "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"],
    "BSD-3-Clause": ["under the BSD 3-Clause License",
                     "nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "ISC": ["under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "MPL-2.0": ["under the Mozilla Public License, version 2.0",
                "subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["under CC BY 4.0", "under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["under CC BY-SA 4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["under CC BY-NC 4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
for _id, _name, _version in (("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
                             ("LGPL-2.1", "Lesser General Public", "2.1"), ("LGPL-3.0", "Lesser General Public", "3"),
                             ("AGPL-3.0", "Affero General Public", "3")):
    NOTICES[f"{_id}-only"] = [f"under the GNU {_name} License, version {_version}", _ONLY.format(_name, _version),
                              f"under the terms of the GNU {_name} License version {_version} as published by"]
    NOTICES[f"{_id}-or-later"] = [_SHORT_LATER.format(_name, _version), _LATER.format(_name, _version)]
NOTICES["GPL-2.0-only"].append("GNU GENERAL PUBLIC LICENSE Version 2, June 1991")
NOTICES["GPL-3.0-only"].append("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007")
NOTICES["LGPL-2.1-only"].append("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999")
NOTICES["LGPL-3.0-only"].append("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007")
NOTICES["AGPL-3.0-only"].append("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007")
for _id, _texts in NOTICES.items():
    _texts.append(f"SPDX-License-Identifier: {_id}")


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words (ASCII letters and digits, lower-cased)."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", " ")), " ")
    return F.when(F.size(words) >= SHINGLE_WORDS, F.zip_with(
        F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)),
        F.slice(words, 3, F.size(words)), lambda ab, c: F.xxhash64(ab, c))).otherwise(F.array().cast("array<bigint>"))


def _complete(hashes: Column) -> Column:
    """Without the two last entries, which lack a second or third word."""
    return F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(0)))


def window_bands(hashes: Column, step: int) -> Column:
    """Start, band number and MinHash of all windows that begin every ``step`` shingles."""
    last = F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1))

    def low(part: Column, seed: int) -> Column:
        return F.array_min(F.transform(part, lambda h: h.bitwiseXOR(F.lit(seed))))

    def bands(start: Column) -> Column:
        part = F.slice(hashes, start, WINDOW)
        return F.array(*(F.struct(start.alias("start"), F.lit(k).alias("band"), low(part, seed).alias("low"))
                         for k, seed in enumerate(BANDS)))

    return F.flatten(F.transform(F.sequence(F.lit(1), last, F.lit(step)), bands))


def license_matches(docs: DataFrame, templates: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """Pairs of doc_id and license_id with the share of the template's shingles found together.

    ``templates`` (license_id, text) is a short stated list, with any number of
    texts for a license; templates under three words are ignored.  Texts that
    share no shingle with any template cannot contain one and skip the windows.
    Null texts match nothing; repeated documents give one row for each id and
    license.  Where notices differ in a few words, the one with the largest
    share in place counts, and of complete ones the longest.
    """
    known = templates.select("license_id", F.array_distinct(_complete(shingles(F.col("text")))).alias("template")).where(
        "size(template) > 0")
    listed = sorted({h for r in known.select("template").collect() for h in r.template})
    wanted = F.array(*(F.lit(h) for h in listed)).cast("array<bigint>")
    hashed = docs.select("doc_id", _complete(shingles(F.col("text"))).alias("hashes")).where(
        F.arrays_overlap("hashes", wanted))
    windows = hashed.select("doc_id", "hashes", F.explode(window_bands(F.col("hashes"), STEP)).alias("w"))
    lows = F.array(*(F.struct(F.lit(k).alias("band"), F.col("shingle").bitwiseXOR(F.lit(seed)).alias("low"))
                     for k, seed in enumerate(BANDS)))
    keys = known.select("license_id", "template", F.explode("template").alias("shingle")).select(
        "license_id", "template", F.explode(lows).alias("k")).select("license_id", "template", "k.band", "k.low")
    near = F.slice("hashes", F.greatest(F.col("w.start") - F.size("template"), F.lit(1)),
                   2 * F.size("template") + WINDOW)
    found = windows.join(F.broadcast(keys), (F.col("w.band") == keys["band"]) & (F.col("w.low") == keys["low"])).select(
        "doc_id", "w.start", "license_id", F.size("template").alias("length"),
        (F.size(F.array_intersect("template", near)) / F.size("template")).alias("contained"))
    best = found.groupBy("doc_id", "start").agg(F.max(F.struct("contained", "length", "license_id")).alias("m")).select(
        "doc_id", "m.*")
    return best.groupBy("doc_id", "license_id").agg(F.max("contained").alias("contained")).where(
        F.col("contained") >= least)


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as a template table."""
    pairs = F.array(*(F.struct(F.lit(k).alias("license_id"), F.lit(text).alias("text"))
                      for k, texts in NOTICES.items() for text in texts))
    return spark.range(1).select(F.explode(pairs).alias("n")).select("n.*")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names; an empty list for most."""
    docs = documents(spark, base_dir)
    found = license_matches(docs, notices(spark)).groupBy("doc_id").agg(
        F.array_sort(F.collect_list("license_id")).alias("licenses"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
