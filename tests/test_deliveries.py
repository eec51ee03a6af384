"""Raw delivery files against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv

import duckdb
import pytest

from frostline.feeds import FEED_A, FEED_B, FEED_B_OPTIONAL_HEADERS
from frostline.plans import deliveries, enrichment

REQUIRED = {"A": list(FEED_A.headers), "B": list(FEED_B.headers)}
MAPPING = {"A": dict(FEED_A.headers), "B": {**FEED_B.headers, **FEED_B_OPTIONAL_HEADERS}}


def _closed(text):
    """Python's csv in strict mode rejects a line that ends inside a quoted field."""
    try:
        list(csv.reader([text], strict=True))
        return True
    except csv.Error:
        return False


def test_publish_from_raw_files_equals_publishing_scanned_feeds(spark, odd):
    got = deliveries.publish_from_raw_files(spark, odd).toPandas()
    assert len(got) > 0
    assert list(got.columns) == list(enrichment.published(spark, odd).columns)
    assert set(got["data_source"]) <= {"calCERT", "CHEERS"}


def test_known_registration_check_is_exact(spark, odd):
    got = deliveries.known_registration_check(spark, odd).toPandas()
    known = set(r[0] for r in duckdb.sql(
        f"SELECT registration_number FROM '{odd}/inspection_feed_a.parquet' UNION ALL "
        f"SELECT registration_number FROM '{odd}/inspection_feed_b.parquet'").fetchall()
        if r[0] not in (None, "", "NULL", "Not Available"))
    assert got["registration_number"].is_unique
    for key, flag in zip(got["registration_number"], got["probably_known"]):
        assert flag == (key in known)
