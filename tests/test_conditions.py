"""Jobs under unusual conditions: partial reruns, tables in parts, very wide lines, no rows."""

from __future__ import annotations

import glob
import math
import shutil

import pandas as pd

from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import parse_decimal, plain_number
from frostline.plans import incremental, ingest
from frostline.plans.curation import TAGGED_COLUMNS
from frostline.sources.tables import FEED_TABLES
from frostline.streaming import queries


def test_a_table_in_parts_streams_like_a_single_file(spark, sf001, scratch_dir):
    for name in FEED_TABLES.values():
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    counts = [sorted(map(str, queries.stream_hourly_landing_counts(spark, tables).collect())) for tables in (sf001, scratch_dir)]
    assert counts[0] == counts[1] and counts[0]


def test_no_rows_give_empty_tables(spark, scratch_dir):
    state = incremental.ArrivalCuration(spark, f"{scratch_dir}/state")
    assert state.clean().columns == state.errors().columns == list(TAGGED_COLUMNS)
    assert state.clean().count() == state.errors().count() == 0
    columns = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in TAGGED_COLUMNS)
    state.apply(spark.createDataFrame([], f"{columns}, arrival long"), 1)
    assert state.clean().count() == state.errors().count() == 0
    header = spark.createDataFrame([("a.csv", 1, ",".join(FEED_A.headers))], "file_name string, line_no long, line string")
    landing = ingest.FileIngest(spark, f"{scratch_dir}/ingest")
    assert landing.run(header) == 1 and landing.landing().count() == 0


def test_numbers_stay_finite_and_plain(spark):
    values = [0.0005, 96.0, 38.25, 1e10, -1.5e-7, 12345678.9, None, 1e300]
    text = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_number("v").alias("t")).collect()]
    assert text[:7] == ["0.0005", "96.0", "38.25", "10000000000.0", "-0.00000015", "12345678.9", None]
    assert [v if t is None else float(t) for v, t in zip(values, text)] == values
    readings = spark.createDataFrame([("9" * 400,), (" 12.5",), ("1e5",)], "v string").select(parse_decimal("v").alias("x"))
    assert [r.x for r in readings.collect()] == [None, 12.5, None] and not math.isinf(readings.agg(F.max("x")).first()[0])
