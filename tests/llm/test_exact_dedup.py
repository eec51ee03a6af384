import hashlib
import re

import pytest

from pyspark.sql import functions as F

from frostline.llm.exact_dedup import deduplicated_documents, drop_exact_copies, duplicate_groups

ROWS = [(5, "a b c"), (3, "abc"), (9, "a  b\nc "), (1, None), (2, ""), (4, " \t"), (6, "x" * 200_000), (7, "x" * 200_000),
        (8, "a b"), (10, "ab"), (11, "Abc"), (11, "Abc"), (12, "\U0001f600 y"), (13, "\U0001f600y")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = []
    for body, members in groups.items():
        keep = min(members)[1]
        out += [(i, keep, len(members), i == keep, hashlib.sha256(body.encode()).hexdigest()) for _, i in members]
    return sorted(out)


@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1), lambda c: F.lit("same")])
def test_groups_equal_brute_force_for_any_hash(documents, digest):
    frame = documents(ROWS, {"keep_id": "7", "key": "'k'", "body": "1"})
    assert sorted(tuple(r) for r in duplicate_groups(frame, digest).collect()) == expected(ROWS)


def test_one_row_per_text_stays_with_its_columns(documents):
    frame = documents(ROWS, {"key": "'k'", "row": "2"})
    kept = drop_exact_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[1] for r in expected(ROWS)})


def test_empty_table(documents):
    assert duplicate_groups(documents([])).count() == 0
    assert drop_exact_copies(documents([])).count() == 0


def test_whole_table(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in deduplicated_documents(spark, odd).collect()) == expected(rows)
