"""Exactly-once ingestion: stops, crashes between data and commit, and reruns."""

from __future__ import annotations

from frostline.feeds import FEED_A
from frostline.plans import ingest


def test_waiting_files_are_loaded_in_one_job(spark, scratch_dir, monkeypatch):
    # Made-up files with a header of provider A each; one of them has a line with an open quote.
    header = ",".join(FEED_A.headers)
    record = ",".join("x" for _ in FEED_A.headers)
    lines = spark.createDataFrame([(f"f{i:02}.csv", n, line) for i in range(12) for n, line in enumerate(
        [header, record, '"open' if i == 5 else record], 1)], "file_name string, line_no long, line string")
    loads, load = [], ingest.FileIngest.load
    monkeypatch.setattr(ingest.FileIngest, "load", lambda job, lines, *batches: loads.append(batches) or load(job, lines, *batches))
    job = ingest.FileIngest(spark, f"{scratch_dir}/landing", files_per_batch=1)
    assert job.run(lines, stop_after=2) == 2 and job.committed() == [0, 1]
    assert job.run(lines) == 10 and job.run(lines) == 0
    assert len(loads) == 2 and job.committed() == job.planned() == list(range(12))
    assert job.landing().groupBy("file_name").count().count() == 12 and job.landing().count() == 23
    assert [r.file_name for r in spark.read.parquet(f"{job.root}/quarantine").collect()] == ["f05.csv"]
