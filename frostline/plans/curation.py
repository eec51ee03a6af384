"""Curation: normalise each feed and split it into current and superseded rows.

Each feed is resolved on its own. The clean table holds every current row; the
error table holds all other normalised rows, including rows without a
registration number. Together they equal the normalised input as a bag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B, FEEDS, FeedSpec
from frostline.functions.columns import normalise_feed
from frostline.operators import revisions
from frostline.operators.skew import HOT_GROUP_ROWS
from frostline.plans.sql_fragments import (REVISION, STEM, curated_columns, current_select, feed_ctes,
                                           normalised_select)
from frostline.sources.tables import read_feed

# Columns of the combined current/superseded outputs that carry a feed tag.
TAGGED_COLUMNS = ("feed", "delivery_file", "line_no", "registration_number", "agency", "city", "zip_code",
                  "installer", "rater", "author", "refrigerant", "liquid_pressure", "condenser_temp",
                  "suction_pressure", "evaporator_temp")


def normalised(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Markers blanked per column and the fallback applied; all landing and extra columns kept."""
    return normalise_feed(feed, spec)


def flag_feed(feed: DataFrame, spec: FeedSpec, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Normalised rows with ``is_current``; the one plan both outputs of curation read."""
    return revisions.flag_current(normalised(feed, spec), hot_rows=hot_rows)


def clean_rows(flagged: DataFrame, spec: FeedSpec) -> DataFrame:
    return flagged.where("is_current").select(*spec.curated_columns)


def error_rows(flagged: DataFrame, spec: FeedSpec) -> DataFrame:
    return flagged.where(~F.col("is_current")).select(*spec.curated_columns)


def curate(feed: DataFrame, spec: FeedSpec, hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """(clean, error) for one feed."""
    flagged = flag_feed(feed, spec, hot_rows)
    return clean_rows(flagged, spec), error_rows(flagged, spec)


def tag_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add the feed letter and put the columns in the shared tagged order."""
    return df.withColumn("feed", F.lit(spec.name)).select(*TAGGED_COLUMNS)


def read_normalised(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return normalised(read_feed(spark, tables_dir, spec), spec)


def current_rows(spark: SparkSession, tables_dir: str, spec: FeedSpec, keep: tuple = ()) -> DataFrame:
    """Current rows under the curated columns, plus any columns named in ``keep``."""
    flagged = flag_feed(read_feed(spark, tables_dir, spec), spec)
    return flagged.where("is_current").select(*spec.curated_columns, *keep)


def flagged_both(spark: SparkSession, tables_dir: str, keep: tuple = ()) -> DataFrame:
    """Normalised rows of both feeds with ``is_current``, under the tagged columns plus ``keep``."""
    parts = [flag_feed(read_feed(spark, tables_dir, s), s).withColumn("feed", F.lit(s.name))
             .select(*TAGGED_COLUMNS, "is_current", *keep) for s in (FEED_A, FEED_B)]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables.
# ---------------------------------------------------------------------------

def _keys_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised registration numbers of both feeds, tagged with the feed."""
    parts = [read_normalised(spark, tables_dir, s).select(F.lit(s.name).alias("feed"), "registration_number")
             for s in (FEED_A, FEED_B)]
    return parts[0].unionByName(parts[1])


def revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and feed: row count, greatest revision and rows carrying it."""
    return revisions.family_summary(_keys_by_feed(spark, tables_dir), by=("feed",)).select(
        "feed", "stem", "n_rows", "max_revision", "n_current")


def multi_row_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning registration numbers of families with more than one row, per feed."""
    summary = revisions.family_summary(_keys_by_feed(spark, tables_dir), by=("feed",))
    return revisions.multi_row_families(summary, by=("feed",))


def single_row_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers of families with exactly one row, per feed."""
    summary = revisions.family_summary(_keys_by_feed(spark, tables_dir), by=("feed",))
    return revisions.single_row_families(summary, by=("feed",))


def has_multi_row_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows, A and B: whether the feed has any family with more than one row.
    Each feed is answered from its own rows only."""
    parts = []
    for spec in (FEED_A, FEED_B):
        keys = read_normalised(spark, tables_dir, spec).select("registration_number")
        parts.append(revisions.has_multi_row_family(revisions.family_summary(keys))
                     .select(F.lit(spec.name).alias("feed"), "has_multi"))
    return parts[0].unionByName(parts[1])


DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
_AS_OF_FILTER = "WHERE received_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def current_rows_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time travel: the clean tables of both feeds as they stood at ``as_of``,
    judged only on rows that had landed by then."""
    parts = []
    for spec in FEEDS.values():
        landed = read_feed(spark, tables_dir, spec).where(F.col("received_at") <= F.lit(as_of))
        parts.append(tag_feed(clean_rows(flag_feed(landed, spec), spec), spec))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

CURRENT_ROWS_A_SQL = f"WITH {feed_ctes()} SELECT {curated_columns(FEED_A)} FROM cur_a"
CURRENT_ROWS_B_SQL = f"WITH {feed_ctes()} SELECT {curated_columns(FEED_B)} FROM cur_b"

TAGGED_SQL_COLUMNS = ", ".join(TAGGED_COLUMNS[1:])

SUPERSEDED_ROWS_SQL = (
    f"WITH {feed_ctes()} "
    f"SELECT 'A' AS feed, * FROM (SELECT {TAGGED_SQL_COLUMNS} FROM norm_a EXCEPT ALL SELECT {TAGGED_SQL_COLUMNS} FROM cur_a) "
    f"UNION ALL "
    f"SELECT 'B' AS feed, * FROM (SELECT {TAGGED_SQL_COLUMNS} FROM norm_b EXCEPT ALL SELECT {TAGGED_SQL_COLUMNS} FROM cur_b)")

_FAMILY_KEYS = (
    f"{feed_ctes()}, keys AS (SELECT 'A' AS feed, registration_number FROM norm_a "
    f"UNION ALL SELECT 'B' AS feed, registration_number FROM norm_b), "
    f"fam AS (SELECT feed, {STEM} AS stem, {REVISION} AS rev FROM keys WHERE registration_number IS NOT NULL), "
    f"summary AS (SELECT f.feed, f.stem, count(*) AS n_rows, max(f.rev) AS max_revision, "
    f"sum(CASE WHEN f.rev = m.mr THEN 1 ELSE 0 END) AS n_current FROM fam f "
    f"JOIN (SELECT feed, stem, max(rev) AS mr FROM fam GROUP BY feed, stem) m "
    f"ON f.feed = m.feed AND f.stem = m.stem GROUP BY f.feed, f.stem)")

REVISION_SUMMARY_SQL = f"WITH {_FAMILY_KEYS} SELECT feed, stem, n_rows, max_revision, n_current FROM summary"
MULTI_ROW_FAMILIES_SQL = (f"WITH {_FAMILY_KEYS} SELECT feed, stem || max_revision AS registration_number "
                          f"FROM summary WHERE n_rows > 1")
SINGLE_ROW_FAMILIES_SQL = (f"WITH {_FAMILY_KEYS} SELECT feed, stem || max_revision AS registration_number "
                           f"FROM summary WHERE n_rows = 1")
HAS_MULTI_ROW_FAMILY_SQL = (
    f"WITH {_FAMILY_KEYS} SELECT f.feed, coalesce(bool_or(s.n_rows > 1), false) AS has_multi "
    f"FROM (VALUES ('A'), ('B')) f(feed) LEFT JOIN summary s ON s.feed = f.feed GROUP BY f.feed")

CURRENT_ROWS_AS_OF_SQL = (
    f"WITH norm_a AS ({normalised_select(FEED_A, extra=_AS_OF_FILTER)}), "
    f"norm_b AS ({normalised_select(FEED_B, extra=_AS_OF_FILTER)}), "
    f"cur_a AS ({current_select('norm_a')}), cur_b AS ({current_select('norm_b')}) "
    f"SELECT 'A' AS feed, {TAGGED_SQL_COLUMNS} FROM cur_a UNION ALL SELECT 'B' AS feed, {TAGGED_SQL_COLUMNS} FROM cur_b")
