"""Streaming jobs: final results against expected-result SQL, and resuming after a stop."""

from __future__ import annotations

import os

import pytest

from frostline.feeds import FEED_A, FEED_B
from frostline.plans.enrichment import curve_index
from frostline.streaming import deliveries, feeds, late_revisions, queries
from helpers import assert_same_bag, duck, rows_of

CASES = [
    (queries.stream_current_revisions, queries.STREAM_CURRENT_REVISIONS_SQL),
    (queries.stream_expected_temperatures, queries.STREAM_EXPECTED_TEMPERATURES_SQL),
    (queries.stream_hourly_landing_counts, queries.STREAM_HOURLY_LANDING_COUNTS_SQL),
    (queries.stream_dedup_landings, queries.STREAM_DEDUP_LANDINGS_SQL),
    (queries.stream_late_revision_alerts, queries.STREAM_LATE_REVISION_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_bag(query(spark, tables), duck(sql, tables))


def _split_by_landing(spark, tables, spec, folder, parts=4):
    """Write one feed as several files in landing order, as an inbox would receive them."""
    rows = spark.read.parquet(f"{tables}/inspection_feed_{spec.name.lower()}.parquet")
    cuts = rows.selectExpr(f"percentile_approx(received_at, array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    bounds = [None, *cuts, None]
    paths = []
    for i in range(parts):
        part = rows
        if bounds[i] is not None:
            part = part.where(rows.received_at > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(rows.received_at <= bounds[i + 1])
        path = f"{folder}/staged/{spec.name}-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(path, inbox, spec, i):
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        os.link(os.path.join(path, f), os.path.join(inbox, f"feed_{spec.name.lower()}_{i:03d}_{f}"))


def test_resume_after_stop_matches_one_pass(spark, odd, scratch_dir):
    inbox = f"{scratch_dir}/inbox"
    staged = {s.name: _split_by_landing(spark, odd, s, scratch_dir) for s in (FEED_A, FEED_B)}
    run_counts = feeds.StreamRun(f"{scratch_dir}/counts")
    run_late = feeds.StreamRun(f"{scratch_dir}/late")
    run_current = feeds.StreamRun(f"{scratch_dir}/current")
    run_temps = feeds.StreamRun(f"{scratch_dir}/temps")
    index = curve_index(spark, odd)

    def streams():
        return {s.name: feeds.feed_stream(spark, inbox, s, pattern=f"feed_{s.name.lower()}_*.parquet",
                                          max_files_per_trigger=1) for s in (FEED_A, FEED_B)}

    for i in range(4):
        for spec in (FEED_A, FEED_B):
            _land(staged[spec.name][i], inbox, spec, i)
        if i in (1, 3):
            feeds.run_hourly_landing_counts(streams(), run_counts)
            feeds.run_current_revisions(streams(), run_current)
            feeds.run_expected_temperatures(streams(), index, run_temps)
            s = streams()
            keyed = feeds._keys(s["A"], FEED_A).unionByName(feeds._keys(s["B"], FEED_B))
            late_revisions.run_late_revision_alerts(keyed, run_late)
    assert_same_bag(feeds.hourly_landing_counts_table(spark, run_counts),
                    duck(queries.STREAM_HOURLY_LANDING_COUNTS_SQL, odd))
    assert_same_bag(feeds.current_revisions_table(spark, run_current),
                    duck(queries.STREAM_CURRENT_REVISIONS_SQL, odd))
    assert_same_bag(spark.read.parquet(run_temps.output), duck(queries.STREAM_EXPECTED_TEMPERATURES_SQL, odd))
    assert_same_bag(late_revisions.late_revision_alerts_table(spark, run_late),
                    duck(queries.STREAM_LATE_REVISION_ALERTS_SQL, odd))
    # A further run with nothing new changes nothing.
    feeds.run_hourly_landing_counts(streams(), run_counts)
    again = feeds.hourly_landing_counts_table(spark, run_counts).toPandas()
    assert rows_of(again, again.columns) == rows_of(duck(queries.STREAM_HOURLY_LANDING_COUNTS_SQL, odd),
                                                    again.columns)


def test_waiting_delivery_files_share_a_batch(spark, sf001, scratch_dir):
    # Made-up deliveries of provider A: each file holds the next revision of one registration.
    run, index = feeds.StreamRun(f"{scratch_dir}/published"), curve_index(spark, sf001)
    os.makedirs(f"{scratch_dir}/inbox")
    for files in ("ABCDE", "FG"):
        for revision in files:
            fields = {"registration_number": f"R1{revision}", "refrigerant": "R22", "liquid_pressure": "200", "suction_pressure": "70"}
            with open(f"{scratch_dir}/inbox/{revision}.csv", "w") as out:
                out.write(",".join(FEED_A.headers) + "\n" + ",".join(fields.get(c, "x") for c in FEED_A.headers.values()) + "\n")
        deliveries.run_published_stream(spark, f"{scratch_dir}/inbox", index, run)
        assert [r.registration_number for r in deliveries.current_published(spark, run).collect()] == [f"R1{files[-1]}"]
    assert sorted(os.listdir(run.output)) == ["batch_id=0", "batch_id=1"]
