"""Operator-level checks on small made-up rows, odd cases included."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import parse_decimal, split_to_columns
from frostline.operators import revisions
from frostline.operators.curve import build_curve_index, lookup_temperature
from frostline.plans import curation
from frostline.sources.tables import read_feed
from helpers import rows_of

# A made-up curve for the test; 200 is written two ways and carries two temperatures.
CURVE = [("50.0", "10"), ("100.0", "30"), ("110.0", "36"), ("120.0", "40"), ("200.0", "70"), ("200", "74"),
         ("300.0", "96"), ("400.0", "116")]


def test_revision_rules(spark):
    # Made-up registration numbers for the test.
    keys = ["X1A", "X1a", "X9", "X10", "Y1A", "Y1B", "Y1B", None, "Z ", "Z"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "registration_number string, i int")
    flags = dict(revisions.flag_current(df).select("i", "is_current").collect())
    # 'a' beats 'A' and '0'; X10 belongs to stem 'X1' and X9 to stem 'X'; both Y1B rows win;
    # null keys never win; 'Z ' (stem 'Z', revision ' ') and 'Z' (stem '', revision 'Z') differ.
    assert [flags[i] for i in range(len(keys))] == [False, True, True, False, False, True, True, False, True, True]


def test_hot_families_give_the_same_flags(spark, odd):
    feed = curation.normalised(read_feed(spark, odd, FEED_A), FEED_A)
    base = revisions.flag_current(feed).toPandas()
    split = revisions.flag_current(feed, hot_rows=3).toPandas()
    assert rows_of(base, base.columns) == rows_of(split, split.columns)


def test_clean_plus_error_is_the_input(spark, odd):
    for spec in (FEED_A, FEED_B):
        feed = curation.normalised(read_feed(spark, odd, spec), spec).select(*spec.curated_columns)
        clean, error = curation.curate(read_feed(spark, odd, spec), spec)
        both = clean.unionByName(error).toPandas()
        assert rows_of(both, both.columns) == rows_of(feed.toPandas(), both.columns)
        again = revisions.latest_revision(clean).toPandas()
        assert rows_of(again, again.columns) == rows_of(clean.toPandas(), again.columns)


def test_bracket_lookup_edge_cases(spark):
    curve = spark.createDataFrame(CURVE, "pressure_liquid_psig string, temp_f string")
    index = build_curve_index(curve)
    readings = ["300", "101", "250", "20", "500", "100", "NULL", "abc", "NaN", "Infinity", " 200 ", "1e2", None]
    df = spark.createDataFrame([(r,) for r in readings], "r string").withColumn("v", parse_decimal("r"))
    got = dict(lookup_temperature(df, "v", index, "t").select("r", "t").collect())
    # Exact hit; bracket mean (not interpolation); a repeated knot written two ways is
    # row-weighted; both ends clamp; unparseable readings give null.
    assert got["300"] == 96.0 and got["101"] == 33.0 and got["250"] == 80.0
    assert got["20"] == 10.0 and got["500"] == 116.0 and got["100"] == 30.0 and got[" 200 "] == 72.0
    assert all(got[r] is None for r in ("NULL", "abc", "NaN", "Infinity", "1e2"))


def test_offset_uses_double_arithmetic(spark):
    curve = spark.createDataFrame(CURVE, "pressure_liquid_psig string, temp_f string")
    index = build_curve_index(curve)
    df = spark.createDataFrame([("134.7", "R410A"), ("114.7", "R410A"), ("120", "R22")], "r string, ref string")
    from frostline.functions.columns import adjusted_reading
    got = lookup_temperature(df.withColumn("v", adjusted_reading("r", "ref")), "v", index, "t").collect()
    temps = {(row["r"], row["ref"]): row["t"] for row in got}
    # 134.7 - 14.7 is 119.99999999999999 in doubles, so it falls between 110 and 120.
    assert temps[("134.7", "R410A")] == 38.0 and temps[("114.7", "R410A")] == 30.0 and temps[("120", "R22")] == 40.0


def test_split_and_semi_join_and_except(spark):
    df = spark.createDataFrame([("a,,c",), ("x",)], "packed string")
    rows = df.select(*split_to_columns("packed", ["p", "q", "r"])).collect()
    assert [tuple(r) for r in rows] == [("a", "", "c"), ("x", None, None)]
    keyed = spark.createDataFrame([("K1", 1), ("K1", 1), ("K2", 2)], "registration_number string, v int")
    keys = spark.createDataFrame([("K1",), ("K1",)], "registration_number string")
    assert revisions.join_winning_keys(keyed, keys).count() == 2
    assert sorted(tuple(r) for r in revisions.except_rows(keyed, keyed.limit(0)).collect()) == \
        [("K1", 1), ("K1", 1), ("K2", 2)]
    assert revisions.except_rows(keyed, keyed.where(F.col("v") == 1).limit(1)).count() == 2
