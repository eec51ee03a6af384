"""How the clean and published tables change over time, and taking deliveries back.

A row becomes current when it lands, unless a greater revision of its family has landed by
then, and stops being current when one lands. So its time in the clean table follows from the first
landing of each revision: at most one entry per revision character and family, joined back to the
rows without sending a large family to one task. Counting rows in and out by day gives the changes
of the published table, which a downstream copy can add up.

``StandingTables`` keeps clean and error rows together, as versions. Withdrawing deliveries writes the next
version: rows of the withdrawn days are gone, and families that lost all their current rows get
those of their greatest remaining revision back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEEDS, PUBLISHED_COLUMNS
from frostline.functions.columns import key_revision, key_stem, utc_date
from frostline.operators.skew import HOT_GROUP_ROWS, join_group_values
from frostline.plans.curation import TAGGED_COLUMNS
from frostline.plans.enrichment import curve_index, enrich
from frostline.plans.incremental import STORED_ROWS, hadoop_children, tagged_arrivals
from frostline.plans.sql_fragments import REVISION, STEM, feed_ctes
from frostline.session import work_dir

FAMILY = ["feed", "stem"]


def _with_family(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"stem": key_stem("registration_number"), "code": F.ascii(key_revision("registration_number"))})


def lifetimes(rows: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """The rows that are ever current, with ``until``: the ``arrival`` that replaces them (null: none
    does). A row that arrives with or after a greater revision is never current."""
    keyed = _with_family(rows.where("registration_number is not null"))
    landings = keyed.groupBy(*FAMILY, "code").agg(F.min("arrival").alias("first"), F.count(F.lit(1)).alias("n"))
    families = landings.groupBy(*FAMILY).agg(F.collect_list(F.struct("code", "first")).alias("landings"), F.sum("n").alias("__n"))
    greater = F.filter("landings", lambda x: x["code"] > F.col("code"))
    return join_group_values(keyed, families, FAMILY, ["landings"], "__n", hot_rows).withColumn(
        "until", F.array_min(F.transform(greater, lambda x: x["first"]))).where(
        "until is null or until > arrival").drop("landings", "stem", "code")


def daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and published row, how many copies more (or, negative, fewer) there are after it."""
    rows, index = lifetimes(tagged_arrivals(spark, tables_dir, utc_date("received_at"))), curve_index(spark, tables_dir)
    parts = [enrich(rows.where(F.col("feed") == name), spec, index, ("arrival", "until")).select(*PUBLISHED_COLUMNS, "arrival", "until")
             for name, spec in FEEDS.items()]
    moves = F.explode(F.array(F.struct(F.col("arrival").alias("landing_date"), F.lit(1).alias("copies")),
                              F.struct(F.col("until").alias("landing_date"), F.lit(-1).alias("copies"))))
    return parts[0].unionByName(parts[1]).select(*PUBLISHED_COLUMNS, moves.alias("move")).where("move.landing_date is not null").groupBy(
        F.col("move.landing_date").alias("landing_date"), *PUBLISHED_COLUMNS).agg(F.sum("move.copies").alias("change")).where("change <> 0")


def write_changes(changes: DataFrame, path: str) -> None:
    """Stores the changes by landing day; days that are written again replace what was there."""
    changes.repartition("landing_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "landing_date").parquet(path)


class StandingTables:
    """Clean and error rows of both feeds under ``root``, one folder per version."""

    def __init__(self, spark: SparkSession, root: str, hot_rows: int = HOT_GROUP_ROWS):
        self.spark, self.root, self.hot_rows = spark, root, hot_rows

    @property
    def version(self) -> int:
        """The last complete version; 0 before anything is stored."""
        return max(hadoop_children(self.spark, f"{self.root}/complete", "version"), default=0)

    def _write(self, rows: DataFrame) -> None:
        version = self.version + 1
        rows.write.mode("overwrite").partitionBy("is_current").parquet(f"{self.root}/rows/version={version}")
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/complete/version={version}")

    def store(self, rows: DataFrame) -> None:
        """Starts from ``rows``: the tagged columns and ``arrival``, the landing date."""
        keyed = _with_family(rows)
        greatest = keyed.where("stem is not null").groupBy(*FAMILY).agg(F.max("code").alias("greatest"), F.count(F.lit(1)).alias("__n"))
        flagged = join_group_values(keyed, greatest, FAMILY, ["greatest"], "__n", self.hot_rows)
        self._write(flagged.withColumns({"is_current": F.coalesce(F.col("code") == F.col("greatest"), F.lit(False)),
                                         "restored_in": F.lit(None).cast("int")}).drop("greatest"))

    def rows(self) -> DataFrame:
        schema = STORED_ROWS.replace("arrival bigint", "arrival date") + ", restored_in int, is_current boolean"
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows/version={self.version}")

    def clean(self) -> DataFrame:
        return self.rows().where("is_current").select(*TAGGED_COLUMNS)

    def errors(self) -> DataFrame:
        return self.rows().where("not is_current").select(*TAGGED_COLUMNS)

    def withdraw(self, first: dt.date, last: dt.date) -> DataFrame:
        """Takes back everything that landed from ``first`` to ``last`` and returns the rows that are
        current again. Without such rows the tables stay as they are."""
        rows, withdrawn = self.rows(), F.col("arrival").between(F.lit(first), F.lit(last))
        if rows.where(withdrawn).isEmpty():
            return rows.where("false").select(*TAGGED_COLUMNS)
        left = rows.where(~withdrawn)
        still_current = left.where("is_current").select(*FAMILY).distinct()
        emptied = rows.where(withdrawn & F.col("is_current")).select(*FAMILY).distinct().join(still_current, FAMILY, "left_anti")
        greatest = left.where("stem is not null").groupBy(*FAMILY).agg(
            F.max("code").alias("greatest"), F.count(F.lit(1)).alias("__n")).join(emptied, FAMILY, "left_semi")
        restored: Column = F.coalesce(F.col("code") == F.col("greatest"), F.lit(False))
        version = self.version + 1
        self._write(join_group_values(left, greatest, FAMILY, ["greatest"], "__n", self.hot_rows).withColumns({
            "restored_in": F.when(restored, version).otherwise(F.col("restored_in")),
            "is_current": F.col("is_current") | restored}).drop("greatest"))
        return self.rows().where(F.col("restored_in") == version).select(*TAGGED_COLUMNS)


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables.
# ---------------------------------------------------------------------------

def clean_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that was ever current, since when, and until when."""
    return lifetimes(tagged_arrivals(spark, tables_dir, F.col("received_at"))).select(
        *TAGGED_COLUMNS, F.col("arrival").alias("current_from"), F.col("until").alias("current_until"))


def published_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rows enter and leave the published table on each landing day, read back from where the
    changes are stored by day."""
    path, changes = work_dir(spark, "published-changes"), daily_changes(spark, tables_dir)
    write_changes(changes, path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def withdraw_deliveries(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 3, 1),
                        last: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Takes the deliveries of some landing days out of the standing tables; returns the rows that
    are current again."""
    tables = StandingTables(spark, work_dir(spark, "standing-tables"))
    tables.store(tagged_arrivals(spark, tables_dir, utc_date("received_at")))
    return tables.withdraw(first, last)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_COLUMNS = ", ".join(TAGGED_COLUMNS[1:])
_KEYED = (f"keyed AS (SELECT 'A' AS feed, {_COLUMNS}, received_at, {STEM} AS stem, {REVISION} AS rev FROM norm_a "
          f"UNION ALL SELECT 'B' AS feed, {_COLUMNS}, received_at, {STEM} AS stem, {REVISION} AS rev FROM norm_b)")

CLEAN_TABLE_HISTORY_SQL = f"""
    WITH {feed_ctes()}, {_KEYED},
    firsts AS (SELECT feed, stem, rev, min(received_at) AS landed FROM keyed GROUP BY ALL),
    replaced AS (SELECT a.feed, a.stem, a.rev, min(b.landed) AS until FROM firsts a
                 JOIN firsts b ON a.feed = b.feed AND a.stem = b.stem AND b.rev > a.rev GROUP BY ALL)
    SELECT feed, {_COLUMNS}, received_at AS current_from, until AS current_until
    FROM keyed LEFT JOIN replaced USING (feed, stem, rev)
    WHERE registration_number IS NOT NULL AND (until IS NULL OR until > received_at)"""

WITHDRAW_DELIVERIES_SQL = f"""
    WITH {feed_ctes()}, {_KEYED},
    left_over AS (SELECT * FROM keyed WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) NOT BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
    before AS (SELECT feed, stem, max(rev) AS rev FROM keyed GROUP BY ALL),
    afterwards AS (SELECT feed, stem, max(rev) AS rev FROM left_over GROUP BY ALL)
    SELECT l.feed, {', '.join('l.' + c for c in TAGGED_COLUMNS[1:])} FROM left_over l
    JOIN afterwards a ON l.feed = a.feed AND l.stem = a.stem AND l.rev = a.rev
    JOIN before b ON l.feed = b.feed AND l.stem = b.stem AND l.rev < b.rev"""
