import random
import re

from frostline.llm import license_scan

# Made-up snippets that a text can be put together from.
SNIPPETS = [
    "This work is licensed under the GNU General Public License, version 3.", "All rights reserved.", "Released under the MIT license.",
    "Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: GPL-2.0-or-later", "GNU Lesser General Public License v2.1", "cc by",
    "Copyright (c) 2011 Example", "(C) all RIGHTS", "reserved", "the public domain", "dedicated to", "general", "public license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "plain words é ß", "mit", "license"]


def _rules():
    rules = {}
    for number, rule in enumerate(license_scan.signature_rules()):
        rules.setdefault(rule.keyword, []).append((number, rule))
    return rules


def _labels(text):
    return [d.label for d in license_scan.resolve(license_scan.detect(text, _rules())[1]) if d.kind != license_scan.KIND_ORDER["phrase"]]


def _texts(n):
    draw = random.Random(3)
    return [draw.choice([" ", "\n", "; "]).join(draw.choices(SNIPPETS, k=draw.randint(0, 12))) for _ in range(n)]


def test_labels():
    assert _labels("This work is licensed under the GNU General Public License, version 3.") == ["gpl-3.0"]
    assert _labels("Released under the terms of the Apache License, Version 2.0") == ["apache-2.0"]
    assert _labels("GNU Lesser General Public License v2.1") == ["lgpl-2.1"]
    assert _labels("GPLv3, or an MIT-style hat") == ["gpl-3.0"]
    assert _labels("licensed under CC BY-SA 4.0; the X11 license") == ["cc-by-sa", "x11"]
    assert _labels("No license is given; he acts under the general public eye in vim and mit.") == []


def test_keywords_drop_no_match():
    every = [(number, rule) for number, rule in enumerate(license_scan.signature_rules())]
    open_rules = {b" ": [(n, license_scan.Rule(r.kind, r.label, b" ", (), r.expression)) for n, r in every]}
    rules = _rules()
    for text in _texts(300):
        assert license_scan.detect(text, rules) == license_scan.detect(text, open_rules)


def test_resolving_equals_comparing_all_pairs():
    draw, phrase = random.Random(8), license_scan.KIND_ORDER["phrase"]
    for _ in range(500):
        spans = set()
        for rule in range(draw.randint(0, 12)):
            start = draw.randint(0, 12)
            spans.add(license_scan.Detection(start, start + draw.randint(1, 6), draw.randint(0, phrase), rule, "x"))
        ordered = sorted(spans, key=lambda d: (d.start, -d.end, d.kind, d.rule))

        def covered(d):
            return any(o.kind <= d.kind and o.start <= d.start and d.end <= o.end
                       and ((o.start, o.end) != (d.start, d.end) or (o.kind, o.rule) < (d.kind, d.rule)) for o in ordered)

        assert license_scan.resolve(ordered) == [d for d in ordered if d.kind == phrase or not covered(d)]


def test_report_equals_plain_phrase_search(spark, documents):
    texts = _texts(200) + [None, "", "cc by cc by", "x" * 200_000 + " CC-BY"]
    got = {r["doc_id"]: r for r in license_scan.license_report(documents(list(enumerate(texts)))).collect()}
    for number, text in enumerate(texts):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        row = got[number]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(row["labels"].split(",")) | set() and 0 <= row["score"] <= 1
        assert (row["score"] > 0) == bool(row["labels"])


def test_columns_pass_through(spark, documents):
    rows = documents([(1, "the MIT license"), (1, "the MIT license"), (None, None)], extra={"licenses": "1", "n_words": "'x'", "kept": "5"})
    got = license_scan.scan(rows).collect()
    assert sorted((r["n_words"], len(r["licenses"]), r["kept"]) for r in got) == [(0, 0, 5), (3, 1, 5), (3, 1, 5)]
    assert license_scan.scan(documents([])).count() == 0
