"""License phrases against a word-by-word search, and notices with small changes."""

from __future__ import annotations

import random
import re

from spamsift.llm.licenses import PHRASES, license_scan


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(8)
    pieces = ["cc", "by", "CC-BY", "general", "General Public License", "public", "license", "all", "rights", "reserved",
              "All rights reserved.", "é", "x", "...", "the", "\x00"]
    rows = [(i, rng.choice([" ", "  ", "\n", ", "]).join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 2, 3, 30, 300]))))
            for i in range(200)]
    rows += [(1000, None), (1001, "cc"), (1002, " cc by"), (1003, "all rights reserved"), (1003, "all rights reserved"), (None, "cc by")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as label", "'a' as words")
    found = license_scan(docs.repartition(3)).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=str) == sorted(
        ((i, *plain_scan(text)) for i, text in rows), key=str)


def test_notices_may_be_changed_a_little(spark):
    rows = [
        (1, "Some text. Licensed under the Apache License, Version 2.0.", "apache-2.0"),
        (2, "Permission is hereby granted, free of charge, to every person obtaining a copy of this fine software and "
            "associated documentation files", "mit"),
        (3, "This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        (4, "Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
        (5, "Licensed under the terms of our club. The license of the car.", ""),
    ]
    found = license_scan(spark.createDataFrame(rows, "doc_id long, text string, expected string")).collect()
    assert {r.doc_id: r.labels for r in found} == {i: labels for i, _, labels in rows}
    assert all((r.score > 0.6) == bool(r.labels) for r in found)
    assert license_scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_usual_wordings_of_short_notices(spark):
    rows = [
        (1, "This package is licensed under the MIT License.", "mit"),
        (2, "Licensed under the Apache License 2.0", "apache-2.0"),
        (3, "Licensed under CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa"),
        (4, "Available under CC BY-SA 3.0, see below", "cc-by,cc-by-sa"),
        (5, "Use it under the 3-clause BSD terms.", "bsd"),
        (6, "Covered by the Mozilla Public License, version 2.0", "mpl-2.0"),
        (7, "She studied at MIT and has a driving license. Apache helicopters, 2.0 tons.", ""),
    ]
    found = license_scan(spark.createDataFrame(rows, "doc_id long, text string, expected string")).collect()
    assert {r.doc_id: r.labels for r in found} == {i: labels for i, _, labels in rows}


def test_related_licenses_are_told_apart(spark):
    rows = [
        (1, "Under the GNU Lesser General Public License, version 3", "gpl,lgpl"),
        (2, "Under the GNU Affero General Public License version 3", "agpl,gpl"),
        (3, "Licensed under the GNU General Public License, version 2.", "gpl,gpl-2.0"),
        (4, "Licensed under the GNU General Public License.", "gpl"),
    ]
    found = license_scan(spark.createDataFrame(rows, "doc_id long, text string, expected string")).collect()
    assert {r.doc_id: r.labels for r in found} == {i: labels for i, _, labels in rows}
