"""History of the clean and published tables, and taking deliveries back."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from frostline.feeds import PUBLISHED_COLUMNS
from frostline.functions.columns import utc_date
from frostline.plans import curation, enrichment, history
from frostline.plans.incremental import tagged_arrivals
from helpers import assert_same_bag, duck


@pytest.mark.parametrize("query,sql", [(history.clean_table_history, history.CLEAN_TABLE_HISTORY_SQL),
                                       (history.withdraw_deliveries, history.WITHDRAW_DELIVERIES_SQL)], ids=["history", "withdraw"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, scale):
    assert assert_same_bag(query(spark, f"{data_root}/{scale}"), duck(sql, f"{data_root}/{scale}"))


def _landed_by(spark, tables, folder, day):
    for name in ("inspection_feed_a", "inspection_feed_b"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(utc_date("received_at") <= F.lit(day)).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{tables}/pt_curve.parquet").write.parquet(f"{folder}/pt_curve.parquet")
    return folder


def test_changes_add_up_to_the_published_table(spark, odd, scratch_dir):
    changes = history.published_changes(spark, odd).cache()
    assert changes.groupBy("landing_date", *PUBLISHED_COLUMNS).count().where("count > 1").isEmpty()
    assert changes.where("change < 0").count() > 0
    for day in (dt.date(2025, 9, 1), dt.date(2026, 12, 31)):
        copies = changes.where(F.col("landing_date") <= F.lit(day)).groupBy(*PUBLISHED_COLUMNS).agg(F.sum("change").alias("n"))
        assert copies.where("n < 0").isEmpty()
        rows = copies.where("n > 0").select(*PUBLISHED_COLUMNS, F.explode(F.sequence(F.lit(1), "n"))).select(*PUBLISHED_COLUMNS)
        assert_same_bag(rows, enrichment.published(spark, _landed_by(spark, odd, f"{scratch_dir}/{day}", day)).toPandas())


def test_writing_days_again_adds_nothing(spark, scratch_dir):
    frame = spark.createDataFrame([(dt.date(2026, 1, d), "x", d) for d in (1, 2, 3)], "landing_date date, agency string, change long")
    history.write_changes(frame, f"{scratch_dir}/changes")
    history.write_changes(frame.where("change = 2"), f"{scratch_dir}/changes")
    assert spark.read.parquet(f"{scratch_dir}/changes").agg(F.count("change"), F.sum("change")).first()[:] == (3, 6)


def test_withdrawing_leaves_what_the_other_rows_give(spark, odd, scratch_dir):
    rows = tagged_arrivals(spark, odd, utc_date("received_at"))
    tables = history.StandingTables(spark, f"{scratch_dir}/tables", hot_rows=50)
    tables.store(rows)
    days = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    assert tables.withdraw(*days).count() > 0 and tables.version == 2
    assert tables.withdraw(*days).isEmpty() and tables.version == 2
    other = history.StandingTables(spark, f"{scratch_dir}/other")
    other.store(rows.where(~F.col("arrival").between(*map(F.lit, days))))
    for table in ("clean", "errors"):
        assert_same_bag(getattr(tables, table)(), getattr(other, table)().toPandas())
    # A second withdrawal starts from the first one's tables.
    tables.withdraw(dt.date(2025, 1, 1), dt.date(2026, 12, 31))
    assert tables.clean().isEmpty() and tables.errors().isEmpty()
    assert curation.TAGGED_COLUMNS == tuple(tables.clean().columns)
