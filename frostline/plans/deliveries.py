"""Jobs over raw delivery files: scanning, validation, and the whole run from
delivered CSV lines to the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import BOTH_MARKERS, FEED_A, FEED_B
from frostline.functions.columns import blank_markers
from frostline.plans import jobs
from frostline.plans.curation import read_normalised
from frostline.session import work_dir
from frostline.sources import delivery_files
from frostline.sources.tables import read_curve, read_feed_files


def provider_feeds(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scanned rows split by provider into feed-shaped frames: the file name stands
    in for the delivery file and each provider keeps only its own columns."""
    def shaped(spec, provider):
        rows = scanned.where(F.col("provider") == provider)
        return rows.select(F.col("file_name").alias("delivery_file"), "line_no",
                           *spec.raw_columns, *spec.extra_columns)
    return shaped(FEED_A, "A"), shaped(FEED_B, "B")


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables.
# ---------------------------------------------------------------------------

def scan_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivered CSV lines of both providers read by their headers into text rows
    under canonical column names; malformed lines are set aside."""
    return delivery_files.scan(read_feed_files(spark, tables_dir))


def feed_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed delivered lines (unclosed quote or wrong field count) with file, line and reason."""
    return delivery_files.quarantine(read_feed_files(spark, tables_dir))


def validate_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header recognised, and counts of data, blank and malformed lines."""
    return delivery_files.validation_report(read_feed_files(spark, tables_dir))


def publish_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from delivered CSV lines to the published table: malformed lines
    quarantined, then clean, error, enriched and published tables written per provider."""
    lines = read_feed_files(spark, tables_dir)
    feed_a, feed_b = provider_feeds(delivery_files.scan(lines))
    layout = jobs.run_stages(spark, {"A": feed_a, "B": feed_b}, read_curve(spark, tables_dir),
                             work_dir(spark, "publish-raw"), quarantine=delivery_files.quarantine(lines))
    return jobs.read_published(spark, layout)


def known_registration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registration in newly delivered files: whether it is already known
    from the landed feeds. Answered exactly by a left join against the distinct
    known keys, so there are neither false negatives nor false positives."""
    known = [read_normalised(spark, tables_dir, s).select("registration_number") for s in (FEED_A, FEED_B)]
    known = known[0].unionByName(known[1]).where(F.col("registration_number").isNotNull()).distinct()
    candidates = (scan_feed_files(spark, tables_dir)
                  .select(blank_markers("registration_number", BOTH_MARKERS[:2]).alias("registration_number"))
                  .where(F.col("registration_number").isNotNull()).distinct())
    flagged = candidates.join(known.withColumn("known", F.lit(True)), "registration_number", "left")
    return flagged.select("registration_number", F.coalesce("known", F.lit(False)).alias("probably_known"))
