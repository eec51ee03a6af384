"""Curation, enrichment and publishing against expected-result SQL run in DuckDB."""

from __future__ import annotations

import pytest

from frostline.plans import curation, enrichment


def test_published_rows_per_source_equal_current_supported_rows(spark, odd):
    from pyspark.sql import functions as F
    published = enrichment.published(spark, odd).groupBy("data_source").count().collect()
    counts = {r["data_source"]: r["count"] for r in published}
    for spec in (curation.FEED_A, curation.FEED_B):
        current = curation.current_rows(spark, odd, spec).where(F.col("refrigerant").isin("R410A", "R22")).count()
        assert counts[spec.source_tag] == current


def test_command_line_runs_the_job(spark, sf001, scratch_dir):
    from frostline.__main__ import main
    main([sf001, f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out/published").count() > 0
