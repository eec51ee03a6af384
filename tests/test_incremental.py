"""Incremental curation: final tables equal a batch run; stops, resumes and replays change nothing."""

from __future__ import annotations

import glob
from pathlib import Path

from pyspark.sql import functions as F

from frostline.plans import curation, incremental
from helpers import assert_same_bag, duck


def test_resume_curation_equals_batch_curation(spark, odd):
    got = incremental.resume_curation_after_stop(spark, odd)
    expected = duck(f"WITH {curation.feed_ctes()} SELECT 'A' AS feed, {curation.TAGGED_SQL_COLUMNS} FROM cur_a "
                    f"UNION ALL SELECT 'B' AS feed, {curation.TAGGED_SQL_COLUMNS} FROM cur_b", odd)
    assert_same_bag(got, expected)


def test_merge_errors_equal_superseded_rows(spark, odd):
    got = incremental.merge_deliveries_into_curated(spark, odd)
    assert_same_bag(got, duck(curation.SUPERSEDED_ROWS_SQL, odd))


def test_stop_resume_and_replay(spark, odd, scratch_dir):
    rows = incremental.tagged_arrivals(spark, odd, incremental.landing_day()).cache()
    stepwise = incremental.ArrivalCuration(spark, f"{scratch_dir}/stepwise", hot_rows=40)
    assert incremental.run_in_steps(stepwise, rows, step=60, stop_after=3) == 3
    through = stepwise.applied_through
    # Replaying applied days is a no-op.
    assert stepwise.apply(rows, through) is False
    assert stepwise.apply(rows, through - 30) is False
    incremental.run_in_steps(stepwise, rows, step=60)
    one_go = incremental.ArrivalCuration(spark, f"{scratch_dir}/one-go")
    incremental.run_in_steps(one_go, rows, step=10_000)
    a, b = stepwise.errors().toPandas(), one_go.errors().toPandas()
    from helpers import rows_of
    assert rows_of(a, a.columns) == rows_of(b, b.columns)
    a, b = stepwise.clean().toPandas(), one_go.clean().toPandas()
    assert rows_of(a, a.columns) == rows_of(b, b.columns)
    assert_same_bag(stepwise.errors(), duck(curation.SUPERSEDED_ROWS_SQL, odd))
    rows.unpersist()


def test_state_after_a_day_matches_batch_curation_of_rows_so_far(spark, odd, scratch_dir):
    rows = incremental.tagged_arrivals(spark, odd, incremental.landing_day())
    state = incremental.ArrivalCuration(spark, f"{scratch_dir}/partial")
    lo = rows.agg({"arrival": "min"}).first()[0]
    state.apply(rows, lo + 200)
    cutoff = f"WHERE CAST(timezone('UTC', received_at) AS DATE) <= DATE '1970-01-01' + INTERVAL {lo + 200} DAY"
    sql = (f"WITH norm_a AS ({curation.normalised_select(curation.FEED_A, extra=cutoff)}), "
           f"norm_b AS ({curation.normalised_select(curation.FEED_B, extra=cutoff)}), "
           f"cur_a AS ({curation.current_select('norm_a')}), cur_b AS ({curation.current_select('norm_b')}) "
           f"SELECT 'A' AS feed, {curation.TAGGED_SQL_COLUMNS} FROM cur_a UNION ALL SELECT 'B', {curation.TAGGED_SQL_COLUMNS} FROM cur_b")
    assert_same_bag(state.clean(), duck(sql, odd))


def test_time_travel_by_day_matches_applying_up_to_that_day(spark, odd, scratch_dir):
    rows = incremental.tagged_arrivals(spark, odd, incremental.landing_day())
    lo = rows.agg({"arrival": "min"}).first()[0]
    full = incremental.ArrivalCuration(spark, f"{scratch_dir}/full")
    incremental.run_in_steps(full, rows, step=10_000)
    partial = incremental.ArrivalCuration(spark, f"{scratch_dir}/partial")
    partial.apply(rows, lo + 150)
    from helpers import rows_of
    a, b = full.clean_as_of(lo + 150).toPandas(), partial.clean().toPandas()
    assert rows_of(a, a.columns) == rows_of(b, b.columns)
    a, b = full.errors_as_of(lo + 150).toPandas(), partial.errors().toPandas()
    assert rows_of(a, a.columns) == rows_of(b, b.columns)


def test_a_job_reads_only_arrivals_with_displaced_rows(spark, scratch_dir):
    """Days 1 and 2 are made unreadable on purpose before day 5 is applied: no row in them moves."""
    def rows(*keys_and_days):
        made_up = [("A", key, f"file {day}", i, day) for i, (key, day) in enumerate(keys_and_days)]
        given = spark.createDataFrame(made_up, "feed string, registration_number string, delivery_file string, line_no long, arrival long")
        from pyspark.sql import functions as F
        missing = [c for c in incremental.TAGGED_COLUMNS if c not in given.columns]
        return given.withColumns({c: F.lit(None).cast("string") for c in missing}).select(*incremental.TAGGED_COLUMNS, "arrival")

    state = incremental.ArrivalCuration(spark, f"{scratch_dir}/days", hot_rows=3)
    early = [("K1A", 1), ("K2B", 1), (None, 1), ("K2A", 2), ("K4A", 2)]
    # K5A is a hot revision that is displaced, K6A one that stays.
    later = [("K3A", 3), ("K3A", 4)] + [("K5A", 3), ("K6A", 4)] * 5
    state.apply(rows(*early, *later), 2)
    state.apply(rows(*early, *later), 4)
    for day in (1, 2):
        for file in glob.glob(f"{state.root}/rows/arrival={day}/*.parquet"):
            with open(file, "wb") as out:
                out.write(b"not a table")
    last = [("K3B", 5), ("K3A", 5), ("K5C", 5), ("K5B", 5), ("K7A", 5), (None, 5), ("K2A", 5)]
    assert state.apply(rows(*last), 5)
    moved = sorted((r.registration_number or "", r.delivery_file) for r in state.errors().collect())
    assert moved == sorted([("", "file 1"), ("K2A", "file 2"), ("K3A", "file 3"), ("K3A", "file 4"), *[("K5A", "file 3")] * 5,
                            ("K3A", "file 5"), ("K5B", "file 5"), ("", "file 5"), ("K2A", "file 5")])


def test_each_arrival_is_stored_in_one_file(spark, scratch_dir):
    """However many tasks its rows come from."""
    empty = [F.lit(None).cast("string").alias(c) for c in curation.TAGGED_COLUMNS if c not in ("feed", "line_no")]
    rows = spark.range(0, 160, 1, 8).select(F.lit("A").alias("feed"), F.col("id").alias("line_no"), *empty, (F.col("id") % 5).alias("arrival"))
    state = incremental.ArrivalCuration(spark, scratch_dir)
    state.apply(rows.select(*curation.TAGGED_COLUMNS, "arrival"), 4)
    assert state.errors().count() == 160
    for table in ("rows", "errors"):
        files = [p.parent.name for p in Path(scratch_dir, table).rglob("*.parquet")]
        assert len(files) == len(set(files)) == 5
