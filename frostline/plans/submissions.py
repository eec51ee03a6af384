"""Questions about how and when inspections are submitted: file latency, raters' workload,
and what resubmissions correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import MICROS_PER_DAY, key_revision, key_stem, utc_date
from frostline.plans.curation import current_rows, read_normalised
from frostline.plans.sql_fragments import REVISION, STEM, feed_ctes
from frostline.sources.tables import read_feed

COMPARED_COLUMNS = ("agency", "city", "zip_code", "installer", "rater", "author", "refrigerant", "liquid_pressure",
                    "condenser_temp", "suction_pressure", "evaporator_temp")


def _real_date(text: Column, pattern: str, layout: str) -> Column:
    """The date that ``text`` spells in exactly this form; null for anything else."""
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(layout)).cast("date"))


def delivery_file_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, the time from the day in its name to its landing."""
    parts = [read_feed(spark, tables_dir, s).groupBy("delivery_file").agg(F.min("received_at").alias("landed_at"))
             .withColumn("feed", F.lit(s.name)) for s in (FEED_A, FEED_B)]
    day = F.regexp_extract("delivery_file", r"(?s)^.*(.{8})\.csv\z", 1)
    files = parts[0].unionByName(parts[1]).withColumn("file_day", _real_date(day, r"^[0-9]{8}\z", "yyyyMMdd"))
    start = F.unix_date("file_day").cast("long") * F.lit(MICROS_PER_DAY)
    return files.select("feed", "delivery_file", "file_day", "landed_at",
                        ((F.unix_micros("landed_at") - start) / F.lit(MICROS_PER_DAY)).alias("latency_days"),
                        F.date_diff(utc_date("landed_at"), F.col("file_day")).alias("days_late"))


def rater_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater and inspection day, the inspections of that day and of the seven days up to it.

    Each inspection is passed on to the seven days it counts for, so both numbers are plain
    grouped counts and no rater's history has to fit in one task."""
    text = F.col("inspection_date")
    day = F.coalesce(_real_date(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
                     _real_date(text, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"))
    rows = current_rows(spark, tables_dir, FEED_B, keep=("inspection_date",)).select(
        "rater", day.alias("day"), "registration_number").where("rater is not null and day is not null").distinct()
    counted = rows.withColumn("inspection_date", F.explode(F.sequence("day", F.date_add("day", 6))))
    counted = counted.groupBy("rater", "inspection_date", "registration_number").agg(
        F.max((F.col("day") == F.col("inspection_date")).cast("long")).alias("that_day"))
    return counted.groupBy("rater", "inspection_date").agg(
        F.sum("that_day").alias("n_inspections"), F.count(F.lit(1)).alias("n_last_7_days")).where("n_inspections > 0")


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each step from one revision of a registration to the next, the columns whose
    values differ."""
    parts = [read_normalised(spark, tables_dir, s).where("registration_number is not null").select(
        F.lit(s.name).alias("feed"), key_stem("registration_number").alias("stem"),
        key_revision("registration_number").alias("revision"), *COMPARED_COLUMNS) for s in (FEED_A, FEED_B)]
    # Sets of values combine before the shuffle, so a family of any size is one row per revision
    # and task. Each value is wrapped, as a set leaves out nulls.
    values = [F.array_sort(F.collect_set(F.struct(c))).alias(c) for c in COMPARED_COLUMNS]
    revisions = parts[0].unionByName(parts[1]).groupBy("feed", "stem", "revision").agg(*values)
    steps = Window.partitionBy("feed", "stem").orderBy("revision")
    changed = F.array_compact(F.array(*[F.when(F.col(c) != F.lag(c).over(steps), F.lit(c)) for c in COMPARED_COLUMNS]))
    return revisions.select("feed", "stem", F.lag("revision").over(steps).alias("from_revision"),
                            F.col("revision").alias("to_revision"), changed.alias("changed_columns")).where("from_revision is not null")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

DELIVERY_FILE_LATENCY_SQL = (
    "WITH f AS (SELECT 'A' AS feed, delivery_file, min(received_at) AS landed_at FROM inspection_feed_a GROUP BY 2 "
    "UNION ALL SELECT 'B', delivery_file, min(received_at) FROM inspection_feed_b GROUP BY 2), "
    "d AS (SELECT *, CAST(try_strptime(regexp_extract(delivery_file, '([0-9]{8})\\.csv$', 1), '%Y%m%d') AS DATE) AS file_day FROM f) "
    "SELECT feed, delivery_file, file_day, landed_at, (epoch_us(landed_at) - epoch_us(file_day)) / 86400000000.0 AS latency_days, "
    "CAST(floor(epoch(landed_at) / 86400) - floor(epoch(file_day) / 86400) AS INT) AS days_late FROM d")

RATER_WORKLOAD_SQL = (
    f"WITH {feed_ctes()}, r AS (SELECT DISTINCT c.rater, c.registration_number, CAST(coalesce("
    f"try_strptime(b.inspection_date, '%Y-%m-%d'), try_strptime(b.inspection_date, '%m/%d/%Y')) AS DATE) AS day "
    f"FROM cur_b c JOIN inspection_feed_b b USING (delivery_file, line_no) WHERE c.rater IS NOT NULL AND "
    f"regexp_matches(b.inspection_date, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}})$')) "
    f"SELECT a.rater, a.day AS inspection_date, count(DISTINCT a.registration_number) AS n_inspections, "
    f"count(DISTINCT w.registration_number) AS n_last_7_days FROM r a JOIN r w ON a.rater = w.rater "
    f"AND w.day BETWEEN a.day - 6 AND a.day WHERE a.day IS NOT NULL GROUP BY 1, 2")

_VALUES = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || {c}, '-'))) AS {c}" for c in COMPARED_COLUMNS)
_CHANGED = ", ".join(f"CASE WHEN {c} <> lag({c}) OVER w THEN '{c}' END" for c in COMPARED_COLUMNS)
REVISION_CHANGES_SQL = (
    f"WITH {feed_ctes()}, k AS (SELECT 'A' AS feed, {STEM} AS stem, {REVISION} AS revision, {', '.join(COMPARED_COLUMNS)} FROM norm_a "
    f"WHERE registration_number IS NOT NULL UNION ALL SELECT 'B', {STEM}, {REVISION}, {', '.join(COMPARED_COLUMNS)} FROM norm_b "
    f"WHERE registration_number IS NOT NULL), v AS (SELECT feed, stem, revision, {_VALUES} FROM k GROUP BY 1, 2, 3), "
    f"s AS (SELECT feed, stem, lag(revision) OVER w AS from_revision, revision AS to_revision, "
    f"list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns FROM v WINDOW w AS (PARTITION BY feed, stem ORDER BY revision)) "
    f"SELECT feed, stem, from_revision, to_revision, array_to_string(changed_columns, ',') AS changed_columns FROM s WHERE from_revision IS NOT NULL")
