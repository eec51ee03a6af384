"""Streaming jobs over the landed feed tables, run to completion.

Each function streams the feed tables found in ``tables_dir``, keeps its
checkpoint and outputs in a new folder under the session's checkpoint root, and
returns the final table. Running the same job again with the same folder
resumes from its checkpoint and processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.feeds import FEED_A, FEED_B
from frostline.plans.enrichment import curve_index
from frostline.plans.sql_fragments import KNOTS_CTE, REVISION, STEM, enriched_select, feed_ctes, normalised_select
from frostline.session import work_dir
from frostline.streaming import feeds, late_revisions


def _streams(spark: SparkSession, tables_dir: str) -> dict:
    return {"A": feeds.feed_stream(spark, tables_dir, FEED_A), "B": feeds.feed_stream(spark, tables_dir, FEED_B)}


def stream_current_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration stem of each feed, read as streams: the winning revision, the
    rows carrying it, all rows, and the first and last landing."""
    run = feeds.StreamRun(work_dir(spark, "stream-current-revisions"))
    feeds.run_current_revisions(_streams(spark, tables_dir), run)
    return feeds.current_revisions_table(spark, run)


def stream_expected_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arriving R410A/R22 row of either feed with its expected temperatures."""
    run = feeds.StreamRun(work_dir(spark, "stream-expected-temperatures"))
    feeds.run_expected_temperatures(_streams(spark, tables_dir), curve_index(spark, tables_dir), run)
    return spark.read.parquet(run.output)


def stream_hourly_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and files landed per feed and UTC hour, by event-time windows over a stream."""
    run = feeds.StreamRun(work_dir(spark, "stream-hourly-landing-counts"))
    feeds.run_hourly_landing_counts(_streams(spark, tables_dir), run)
    return feeds.hourly_landing_counts_table(spark, run)


def stream_dedup_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider A rows read as a stream with repeated landings of a line dropped."""
    run = feeds.StreamRun(work_dir(spark, "stream-dedup-landings"))
    stream = feeds.feed_stream(spark, tables_dir, FEED_A)
    feeds.run_dedup_landings(stream, run)
    return spark.read.parquet(run.output).select(*stream.columns)


def stream_late_revision_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landing after a higher revision of their registration stem had landed."""
    run = feeds.StreamRun(work_dir(spark, "stream-late-revision-alerts"))
    streams = _streams(spark, tables_dir)
    keyed = feeds._keys(streams["A"], FEED_A).unionByName(feeds._keys(streams["B"], FEED_B))
    late_revisions.run_late_revision_alerts(keyed, run)
    return late_revisions.late_revision_alerts_table(spark, run)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_KEYS = (f"{feed_ctes()}, keys AS (SELECT 'A' AS feed, delivery_file, line_no, registration_number, received_at, "
         f"{STEM} AS stem, {REVISION} AS rev FROM norm_a WHERE registration_number IS NOT NULL UNION ALL "
         f"SELECT 'B', delivery_file, line_no, registration_number, received_at, {STEM}, {REVISION} FROM norm_b "
         f"WHERE registration_number IS NOT NULL)")

STREAM_CURRENT_REVISIONS_SQL = (
    f"WITH {_KEYS}, m AS (SELECT feed, stem, max(rev) AS mr FROM keys GROUP BY 1, 2) "
    f"SELECT k.feed, k.stem, m.mr AS current_revision, count(*) FILTER (WHERE k.rev = m.mr) AS n_current_rows, "
    f"count(*) AS n_rows, min(received_at) AS first_received_at, max(received_at) AS last_received_at "
    f"FROM keys k JOIN m ON k.feed = m.feed AND k.stem = m.stem GROUP BY k.feed, k.stem, m.mr")

_DELIVERED_KEYS = (f"norm_a AS ({normalised_select(FEED_A, as_delivered=('registration_number',))}), "
                   f"norm_b AS ({normalised_select(FEED_B, as_delivered=('registration_number',))})")

STREAM_EXPECTED_TEMPERATURES_SQL = (
    f"WITH {_DELIVERED_KEYS}, {KNOTS_CTE}, ea AS ({enriched_select(FEED_A, 'norm_a')}), "
    f"eb AS ({enriched_select(FEED_B, 'norm_b')}) "
    f"SELECT 'A' AS feed, delivery_file, line_no, registration_number, condenser_desired_temperature, "
    f"evaporator_desired_temperature FROM ea UNION ALL SELECT 'B', delivery_file, line_no, registration_number, "
    f"condenser_desired_temperature, evaporator_desired_temperature FROM eb")

STREAM_HOURLY_LANDING_COUNTS_SQL = (
    "SELECT feed, time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, count(*) AS n_rows, "
    "count(DISTINCT delivery_file) AS n_files FROM (SELECT 'A' AS feed, delivery_file, received_at "
    "FROM inspection_feed_a UNION ALL SELECT 'B', delivery_file, received_at FROM inspection_feed_b) GROUP BY 1, 2")

STREAM_DEDUP_LANDINGS_SQL = "SELECT DISTINCT * FROM inspection_feed_a"

STREAM_LATE_REVISION_ALERTS_SQL = (
    f"WITH {_KEYS}, late AS (SELECT k.*, (SELECT max(o.rev) FROM keys o WHERE o.feed = k.feed AND o.stem = k.stem "
    f"AND o.received_at < k.received_at) AS newer_revision FROM keys k) "
    f"SELECT feed, delivery_file, line_no, registration_number, received_at, newer_revision FROM late "
    f"WHERE newer_revision > rev")
