"""Personal data, secrets, licenses and toxicity, on texts and values made up for the tests."""

import re
import time
import zlib

from salestats.llm import toxicity
from salestats.llm.licenses import document_licenses, license_matches, notices
from salestats.llm.personal_data import (MOST_PROBABLE, candidates, document_personal_data, personal_data,
                                         strict_spans)
from salestats.llm.secret_scan import document_secrets, mask_secrets, with_secrets

DOCS = "doc_id long, text string, source string, n_chars long, secrets string"


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_strict_spans_equal_the_plain_patterns():
    texts = ["a.b@c.de_x@y.zz, @@ a@b a@b.c@d.e.f @x.y é@x.yz", "1.2.3.4.5.6.7.8 1.2.3.999 256.1.1.1 0001.2.3.4 1.2.3",
             "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111114111", "+1 (708) 555-4315 12.3 +49--- +1", "",
             "call +1 (375) 555-4393 or mail x.1@mail.example.com from 10.0.0.1", "1" * 5000, "a" * 5000 + "@b.c"]
    for text in texts:
        assert strict_spans(text) == plain_spans(text)


def test_variants_are_found_and_ordinary_numbers_left_alone(spark, data_root):
    base = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    made_up = spark.createDataFrame([
        (-1, "please call 708-555-4315 today"), (-2, "mail jane (at) host (dot) org now"), (-3, None), (-4, ""),
        (-5, "on 2023-05-01 we sold 1,250 of version 1.2.3 in 1990-1995")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(base.unionByName(made_up)).where("doc_id < 0").collect()}
    assert [tuple(s) for s in found[-1].spans] == [(12, 3, 24)] and not found[-1].strict
    assert [s.kind for s in found[-2].spans] == [0]
    assert not found[-3].spans and not found[-4].spans and not found[-5].spans


def test_each_disguised_at_sign_is_proposed_by_itself():
    # Addresses made up for the test.
    for value in ("jane [at] example.com", "jane (at) example.com", "jane at example.com", "jane[at]example.com"):
        assert candidates(f"write to {value} today", []) == [(9, 0, 9 + len(value))]


def test_a_span_stays_if_only_a_removed_one_overlaps_it(spark):
    rows = spark.sql("select array(named_struct('start', 0, 'kind', 3, 'end', 10, 'p', 0.9D), "
                     "named_struct('start', 8, 'kind', 2, 'end', 20, 'p', 0.8D), "
                     "named_struct('start', 18, 'kind', 3, 'end', 30, 'p', 0.7D)) as loose")
    assert [tuple(s) for s in rows.selectExpr(f"{MOST_PROBABLE} as spans").first().spans] == [(0, 3, 10), (18, 3, 30)]


def test_personal_data_of_the_corpus(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for r in document_personal_data(spark, f"{data_root}/sf0.001").collect():
        spans = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert len(r.spans.split(",")) >= len(spans)


def test_secrets_of_the_corpus_and_masking(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    issued = re.compile(r"AKIA[0-9A-Z]{16}|(?:password=|token = \")[0-9a-f]{18,}")
    expected = {r.doc_id for r in docs.collect() if issued.search(r.text or "")}
    assert {r.doc_id for r in document_secrets(spark, base).where("n_secrets > 0").collect()} == expected
    masked = mask_secrets(spark, docs, base)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert not [r for r in masked.collect() if issued.search(r.text or "")]


def test_secrets_need_no_findings_of_both_kinds(spark):
    key = "AKIA" + "ABCD1234" * 2
    rows = [(1, f"key {key} here", "s", 5, "x"), (2, None, None, None, None), (3, "", "s", 0, ""), (3, "", "s", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(str, (r.secrets for r in with_secrets(docs).collect()))) == sorted([str([key]), "[]", "[]", "[]"])
    assert with_secrets(docs.limit(0)).count() == 0


def test_every_place_of_a_secret_is_judged(spark, data_root):
    # Credentials made up for the test.
    value = "9f8b2c4d7e1a6035b7c9"
    made_up = {-1: (f"fixed in commit {value}. Later: token = {value}", [value]), -2: (f"fixed in commit {value}.", []),
               -3: ("see postgres://shop:tr0ub4dor77x@db.internal/sales", ["tr0ub4dor77x"]),
               -4: ("\U0001f511 " * 30 + f"password={value} and again password={value}", [value])}
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "source")
    rows = spark.createDataFrame([(k, text, "s") for k, (text, _) in made_up.items()], "doc_id long, text string, source string")
    found = {r.doc_id: r.secrets for r in with_secrets(corpus.unionByName(rows)).where("doc_id < 0").collect()}
    assert found == {k: secrets for k, (_, secrets) in made_up.items()}


def test_a_text_with_very_many_candidates(spark):
    # Keys made up for the test.
    text = " ".join(f"id {k:08d}abcdef{k:08d}" for k in range(100_000))
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    findings = spark.createDataFrame([(f"a1b2c3d4e5f{k:03d}", before, "s", label) for k in range(20) for before, label in (
        ("token = ", 1.0), ("id ", 0.0))], "value string, before string, path string, label double")
    start = time.monotonic()
    assert [r.secrets for r in with_secrets(docs, findings).collect()] == [[]]
    assert time.monotonic() - start < 60


def test_licenses_verbatim_changed_and_absent(spark):
    rows = [(1, "Intro.\nThis work is licensed under the GNU General Public License, version 3.\nMore."),
            (2, "x y. LICENSED under the\nApache License;  Version 2.0, and CC: licensed under CC BY-NC 4.0"),
            (3, "Permission is hereby granted, free of charge, to any human obtaining a copy of this software"),
            (4, "We were granted a license to sell fish."), (5, None), (6, ""), (7, "the " * 5000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, start string")
    found = {}
    for r in license_matches(docs, notices(spark)).collect():
        found.setdefault(r.doc_id, set()).add(r.license_id)
    assert found == {1: {"GPL-3.0-only"}, 2: {"Apache-2.0", "CC-BY-NC-4.0"}} or found == {
        1: {"GPL-3.0-only"}, 2: {"Apache-2.0", "CC-BY-NC-4.0"}, 3: {"MIT"}}


def test_license_headers_and_short_notices(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} "
              "License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.\n")
    texts = {header.format("General Public", "3"): {"GPL-3.0-or-later"},
             header.format("General Public", "2"): {"GPL-2.0-or-later"},
             header.format("Lesser General Public", "2.1"): {"LGPL-2.1-or-later"},
             header.format("Affero General Public", "3"): {"AGPL-3.0-or-later"},
             "Released under the MIT License.": {"MIT"}, "It is distributed under the terms of the MIT license": {"MIT"},
             "Code: licensed under the MIT License. Text: licensed under CC BY 4.0.": {"MIT", "CC-BY-4.0"},
             "They met under the old licence.": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: set() for k in range(len(texts))}
    for r in license_matches(docs, notices(spark)).collect():
        found[r.doc_id].add(r.license_id)
    assert list(found.values()) == list(texts.values())


def test_alike_license_texts_and_tags(spark):
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
               "the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, "
               "this list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the "
               "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
               "other materials provided with the distribution.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.\n")
    ending = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
    cases = {opening + ending: {"BSD-2-Clause"}, opening + third + ending: {"BSD-3-Clause"},
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted": {"ISC"}, "SPDX-License-Identifier: Unlisted-1.0": set()}
    cases |= {f"// SPDX-License-Identifier: {name}\nint main": {name} for name in
              ("MIT", "Apache-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "LGPL-2.1-or-later", "BSD-3-Clause", "CC-BY-SA-4.0")}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {k: set() for k in range(len(cases))}
    for r in license_matches(docs, notices(spark)).collect():
        found[r.doc_id].add(r.license_id)
    assert list(found.values()) == list(cases.values())


def test_every_notice_of_the_corpus_gets_its_license(spark, data_root):
    lines = {"GNU General Public License, version 3": "GPL-3.0-only", "CC BY-NC 4.0": "CC-BY-NC-4.0",
             "MIT License": "MIT", "Apache License, Version 2.0": "Apache-2.0"}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").collect()}
    expected = {i: sorted(name for line, name in lines.items() if line in text) for i, text in texts.items()}
    assert sum(map(bool, expected.values())) > 200
    assert {r.doc_id: r.licenses for r in document_licenses(spark, f"{data_root}/sf0.1").collect()} == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = ["clown", "idiot", "scum", "worthless", "lowei*"]
    lexicon = toxicity.FuzzyLexicon(terms)
    words = ["clown", "clwn", "clownn", "xclown", "clonw", "idiott", "scum", "scam", "worthles", "worthle", "loweischaft",
             "lowe", "", "c", "clownish"]
    for word in words:
        near = [distance(word, t) for t in terms[:4] if distance(word, t) <= (len(t) >= 5)]
        hit = lexicon.find(word)
        assert (hit is None) == (not near and not word.startswith("lowei"))
        if near:
            assert hit[0] == min(near)


def test_learned_insults_match_misspelled_and_clean_words_do_not(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    terms = toxicity.learned_terms(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").join(labels, "doc_id"))
    lexicon = toxicity.FuzzyLexicon(terms)
    # Misspellings made up for the test.
    for word in ("idiot", "idiott", "stpid", "wrthless", "pathetc", "disgustin", "mron"):
        assert lexicon.find(word), word
    assert not [word for word in ("path", "worth", "disguise", "paths", "worthy") if lexicon.find(word)]


def test_held_out_toxicity(spark, data_root):
    base = f"{data_root}/sf0.1"
    # Junk texts (quality 0) may have lost the words that their toxic label stands for.
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").where("quality = 1").collect()}
    rows = toxicity.document_toxicity(spark, base).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    hits = sum(a and b for a, b in held)
    assert hits >= 0.95 * sum(a for a, _ in held) and hits >= 0.95 * sum(b for _, b in held)


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(docs, labels).collect()] == [0.0, 0.0]
    assert [r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()] == [0.0, 0.0]
