"""License scans: which licenses a text names, grants or quotes.

Hundreds of ordered signature rules read a text's words, in lower case and joined by single
spaces. A rule is gated by keywords: its regular expression only runs on texts
that hold them, which few texts do. The rules come in kinds, strongest first:

* tags for machines ("SPDX-License-Identifier: MIT"),
* sentences of license texts and notices,
* grants ("released under the MIT license"),
* mere names ("the MIT license"),
* the fixed phrases of ``PHRASES``.

Tags, grants and names are made for every license in ``LICENSES``; sentences are
written one by one. A detection is suppressed where a detection of the same or a stronger
kind covers all its words, so "GNU Lesser General Public License" isn't a GPL and a name in a
grant isn't reported again. Fixed phrases are reported wherever they stand.

Rules for odd input: a null text is empty and has no words; of detections with the same
words the one of the earlier rule stays; repeated rows, null ids and further columns
pass through, but columns named like the added ones are replaced; very long texts
are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from frostline.llm.corpus import read_documents

# Kinds by strength, with how sure a detection is.
KINDS = {"tag": 1.0, "text": 0.95, "grant": 0.9, "name": 0.6, "phrase": 0.5}
KIND_ORDER = {kind: number for number, kind in enumerate(KINDS)}
LICENSES_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
    T.StructField("words", T.LongType()), T.StructField("confidence", T.DoubleType())]))

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label: (names without the word "license", version); "?" stands for any version or none.
LICENSES = {
    "0bsd": ("0bsd, bsd zero clause, zero clause bsd", ""),
    "afl-3.0": ("afl, academic free", "3.0"),
    "agpl": ("agpl, affero general public", ""),
    "agpl-3.0": ("agpl, affero general public", "3.0"),
    "apache": ("apache, apache software", ""),
    "apache-1.1": ("apache, apache software", "1.1"),
    "apache-2.0": ("apache, apache software", "2.0"),
    "apsl-2.0": ("apsl, apple public source", "2.0"),
    "artistic-1.0": ("artistic, perl artistic", "1.0"),
    "artistic-2.0": ("artistic, perl artistic", "2.0"),
    "bsd": ("bsd, bsd style", ""),
    "bsd-2-clause": ("bsd 2 clause, 2 clause bsd, simplified bsd, freebsd", ""),
    "bsd-3-clause": ("bsd 3 clause, 3 clause bsd, new bsd, modified bsd, revised bsd", ""),
    "bsd-4-clause": ("bsd 4 clause, 4 clause bsd, original bsd", ""),
    "bsl-1.0": ("bsl, boost software", "1.0"),
    "busl-1.1": ("busl, business source", "1.1"),
    "cc-by": ("cc by, creative commons attribution", "?"),
    "cc-by-nc": ("cc by nc, attribution noncommercial, attribution non commercial", "?"),
    "cc-by-nc-nd": ("cc by nc nd, attribution noncommercial noderivatives, attribution noncommercial noderivs", "?"),
    "cc-by-nc-sa": ("cc by nc sa, attribution noncommercial sharealike, attribution non commercial share alike", "?"),
    "cc-by-nd": ("cc by nd, attribution noderivatives, attribution noderivs, attribution no derivatives", "?"),
    "cc-by-sa": ("cc by sa, attribution sharealike, attribution share alike", "?"),
    "cc0": ("cc0, cc zero, creative commons zero", "?"),
    "cddl-1.0": ("cddl, common development and distribution", "1.0"),
    "cecill-2.1": ("cecill", "2.1"),
    "cpl-1.0": ("cpl, common public", "1.0"),
    "creative-commons": ("creative commons", ""),
    "ecl-2.0": ("ecl, educational community", "2.0"),
    "elastic-2.0": ("elastic", "2.0"),
    "epl-1.0": ("epl, eclipse public", "1.0"),
    "epl-2.0": ("epl, eclipse public", "2.0"),
    "eupl-1.2": ("eupl, european union public", "1.2"),
    "gfdl": ("gfdl, gnu fdl, free documentation", ""),
    "gfdl-1.3": ("gfdl, gnu fdl, free documentation", "1.3"),
    "gpl": ("gpl, general public", ""),
    "gpl-1.0": ("gpl, general public", "1.0"),
    "gpl-2.0": ("gpl, general public", "2.0"),
    "gpl-3.0": ("gpl, general public", "3.0"),
    "isc": ("isc", ""),
    "lgpl": ("lgpl, lesser general public, library general public", ""),
    "lgpl-2.0": ("lgpl, library general public", "2.0"),
    "lgpl-2.1": ("lgpl, lesser general public", "2.1"),
    "lgpl-3.0": ("lgpl, lesser general public", "3.0"),
    "lppl-1.3": ("lppl, latex project public", "1.3"),
    "mit": ("mit, mit x11, expat", ""),
    "mit-0": ("mit 0, mit no attribution", ""),
    "mpl": ("mpl, mozilla public", ""),
    "mpl-1.1": ("mpl, mozilla public", "1.1"),
    "mpl-2.0": ("mpl, mozilla public", "2.0"),
    "ms-pl": ("ms pl, microsoft public", ""),
    "ms-rl": ("ms rl, microsoft reciprocal", ""),
    "ncsa": ("ncsa, university of illinois ncsa open source", ""),
    "odbl-1.0": ("odbl, open database, open data commons open database", "?"),
    "ofl-1.1": ("ofl, open font", "?"),
    "ogl-3.0": ("open government", "3.0"),
    "openssl": ("openssl", ""),
    "osl-3.0": ("osl, open software", "3.0"),
    "php-3.0": ("php", "3.0"),
    "postgresql": ("postgresql", ""),
    "python-2.0": ("psf, python, python software foundation", "?"),
    "qpl-1.0": ("qpl, q public", "1.0"),
    "ruby": ("ruby", ""),
    "sspl-1.0": ("sspl, server side public", "?"),
    "unlicense": ("unlicense", ""),
    "upl-1.0": ("upl, universal permissive", "1.0"),
    "vim": ("vim", ""),
    "wtfpl": ("wtfpl, do what the fuck you want to public", "?"),
    "x11": ("x11", ""),
    "zlib": ("zlib, zlib libpng", ""),
    "zpl-2.1": ("zpl, zope public", "2.1"),
}
# Names that need no "license" beside them.
CLEAR_NAMES = {"agpl", "cc by", "cc by nc", "cc by nc nd", "cc by nc sa", "cc by nd", "cc by sa", "cc0", "cddl", "eupl",
               "gfdl", "gpl", "lgpl", "odbl", "sspl", "unlicense", "wtfpl", "0bsd"}

# Sentences of license texts and notices: (label, keyword, expression).
SENTENCES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "permission notice", "the above copyright notice and this permission notice shall be included in all copies"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("ofl-1.1", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of (?:[^ ]+ ){1,20}nor the names of (?:its|the) contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "compliance", "you may not use this (?:file|work|software) except in compliance with the license"),
    ("apache-2.0", "applicable law", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl", "free software", "(?:this program|it) is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2.0", "later version", "either version 2 of the license or at your option any later version"),
    ("gpl-3.0", "later version", "either version 3 of the license or at your option any later version"),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it"),
    ("lgpl-2.1", "later version", "either version 2 1 of the license or at your option any later version"),
    ("gpl", "verbatim copies", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("wtfpl", "verbatim or", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("fdl", "this document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("epl-2.0", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", "without any express", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "associated a work", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "waive", "(?:have|has) waived all copyright and related or neighboring rights"),
    ("creative-commons", "some rights", "some rights reserved"),
    ("cc-by-sa", "alike", "you must distribute your contributions under the same license as the original"),
    ("public-domain", "public domain", "(?:released|dedicated|placed)(?: in| into| to)+ the public domain"),
    ("public-domain", "public domain", "(?:is|are|falls?)(?: now)? in the public domain"),
    ("public-domain", "known copyright", "free of (?:known )?(?:copyright )?restrictions under copyright law"),
    ("reserved", "reserved", "all rights (?:are )?reserved"),
    ("reserved", "may be reproduced", "no part of (?:this|the) (?:[^ ]+ ){1,4}may be reproduced"),
    ("reserved", "may not be", "may not be (?:reproduced|copied|republished|redistributed|published broadcast) (?:[^ ]+ ){0,12}without (?:[^ ]+ ){0,6}(?:permission|consent)"),
    ("reserved", "prohibited", "unauthori[sz]ed (?:copying|reproduction|distribution|duplication|use) (?:[^ ]+ ){0,12}prohibited"),
    ("proprietary", "proprietary", "(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "trade secret", "contains (?:[^ ]+ ){0,6}trade secrets?"),
    ("proprietary", "end user", "end user licen[sc]e agreement"),
    ("personal-use", "use only", "for (?:personal|private)(?: and| or)?(?: non ?commercial)? use only"),
    ("non-commercial", "commercial", "for non ?commercial (?:use|purposes) only"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:copyright )?(?:19|20)[0-9]{2}"),
]

GRANT = (r"(?:licen[sc]ed|released|distributed|published|available|provided|covered|offered|shared|governed)(?: [^ ]+)? "
         r"(?:under|by)(?: an?| the)?(?: terms(?: and conditions)? of)?(?: an?| the)? ")
# Letters, digits and everything beyond ASCII make words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Rule:
    kind: str
    label: str
    keyword: bytes  # stands in every match
    names: tuple[bytes, ...]  # one of these stands in every match, if there are any
    expression: re.Pattern[bytes]


def _rule(kind: str, label: str, keyword: str, names: list[str], expression: str) -> Rule:
    """Spaces around the expression keep matches to whole words."""
    return Rule(kind, label, keyword.encode(), tuple(n.encode() for n in names), re.compile(f"(?<= )(?:{expression})(?= )".encode()))


def _version(version: str) -> str:
    """Ways to write a version once punctuation has become spaces: "version 3", "v3 0", "3 0 only"."""
    if version == "?":
        return r"(?:(?: (?:international|unported|universal))?(?: version | v ?|v| )[1-4](?: [0-9])?(?: (?:international|unported|universal))?)?"
    if not version:
        return ""
    major, minor = version.split(".")
    minor = "(?: 0)?" if minor == "0" else f" {minor}"
    return rf"(?: version | v ?|v| ){major}{minor}(?: (?:only|or later))?"


def signature_rules() -> list[Rule]:
    """All rules in order."""
    tags, grants, mentions = [], [], []
    for label, (names, version) in LICENSES.items():
        names = names.split(", ")
        name, number = rf"(?:the )?(?:gnu )?(?:{'|'.join(sorted(names, key=len, reverse=True))})", _version(version)
        full = rf"{name}(?: licen[sc]e)?{number}(?: licen[sc]e)?"
        clear = [n for n in names if n in CLEAR_NAMES]
        tags.append(_rule("tag", label, " spdx ", names, f"spdx licen[sc]e identifier {full}"))
        grants.append(_rule("grant", label, " under " if version else "ed under ", names, GRANT + full))
        mentions.append(_rule("name", label, " licen", names, rf"{name} licen[sc]e{number}|{name}{number} licen[sc]e"))
        mentions += [_rule("name", label, f" {n}", [], f"{n}{number}") for n in clear]
    texts = [_rule("text", label, keyword, [], expression) for label, keyword, expression in SENTENCES]
    phrases = [_rule("phrase", label, phrase, [], phrase) for phrase, label in PHRASES.items()]
    return tags + texts + grants + mentions + phrases


@dataclass(frozen=True)
class Detection:
    start: int  # word number
    end: int
    kind: int
    rule: int
    label: str


def detect(text: str, rules: dict[bytes, list[tuple[int, Rule]]]) -> tuple[int, list[Detection]]:
    """Number of words, and all detections in the order of their starts, longest and strongest first."""
    words = text.encode().translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found = []
    for keyword, gated in rules.items():
        if keyword in line:
            for number, rule in gated:
                if not rule.names or any(n in line for n in rule.names):
                    found += [(m.start(), m.end(), number, rule) for m in rule.expression.finditer(line)]
    detections, place, word = [], 0, -1
    for start, end, number, rule in sorted(found, key=lambda f: f[0]):
        word, place = word + line.count(b" ", place, start), start
        detections.append(Detection(word, word + 1 + line.count(b" ", start, end), KIND_ORDER[rule.kind], number, rule.label))
    return len(words), sorted(detections, key=lambda d: (d.start, -d.end, d.kind, d.rule))


def resolve(detections: list[Detection]) -> list[Detection]:
    """Without those that a detection of the same or a stronger kind covers; phrases stay."""
    kept, reach = [], [0] * len(KINDS)  # how far detections of each kind reach so far
    for d in detections:
        if d.kind == KIND_ORDER["phrase"] or max(reach[:d.kind + 1]) < d.end:
            kept.append(d)
        reach[d.kind] = max(reach[d.kind], d.end)
    return kept


def scan(documents: DataFrame) -> DataFrame:
    """Adds ``n_words`` and ``licenses``: the detections by place, each with its kind, label,
    first word (from 0), number of words and confidence."""
    rows = documents.drop("n_words", "licenses")
    names = rows.columns
    schema = T.StructType([*rows.schema, T.StructField("n_words", T.LongType()), T.StructField("licenses", LICENSES_TYPE)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules: dict[bytes, list[tuple[int, Rule]]] = {}
        for number, rule in enumerate(signature_rules()):
            rules.setdefault(rule.keyword, []).append((number, rule))
        kinds = list(KINDS)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(names.index("text")):
                count, detections = detect(text.as_py() or "", rules)
                counts.append(count)
                found.append([{"kind": kinds[d.kind], "label": d.label, "first_word": d.start, "words": d.end - d.start,
                               "confidence": KINDS[kinds[d.kind]]} for d in resolve(detections)])
            yield pa.RecordBatch.from_pydict(dict(zip(names, batch.columns)) | {
                "n_words": pa.array(counts, pa.int64()), "licenses": pa.array(found, to_arrow_type(LICENSES_TYPE))})

    return rows.mapInArrow(search, schema)


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, where the fixed phrases stand, all labels, and how sure the surest is."""
    found = scan(documents.select("doc_id", "text"))
    phrases = F.filter("licenses", lambda d: d["kind"] == "phrase")

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    starts = F.transform(phrases, lambda d: d["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document says about its license."""
    return license_report(read_documents(spark, tables_dir))
