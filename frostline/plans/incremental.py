"""Incremental curation: deliveries applied in arrival order, resumable after a stop.

Rows arrive with an *arrival* ordinal (a UTC landing day, or a delivery batch).
The job keeps, under its own folder:

``rows/arrival=<n>``
    the normalised rows of each arrival;
``landings/through=<n>``
    per (feed, stem, revision) the first and the last arrival that carried that revision
    and its number of rows, as of arrival ``n`` (at most one entry per revision character
    of a family);
``displaced/through=<n>``
    the revisions that lost their place to a higher one in the job that ended at ``n``;
``errors/error_at=<n>``
    rows that moved to the error table at arrival ``n``: rows without a key on
    arrival, rows that are already superseded on arrival, and clean rows
    displaced when a higher revision of their family arrived;
``progress/through=<n>``
    written last: arrivals up to ``n`` are applied.

A row leaves the clean table at ``max(its arrival, first arrival of any higher
revision of its family)``. Applying several arrivals in one job therefore gives
exactly the tables that applying them one at a time would give, and each write
replaces only the partitions of the arrivals being applied, so a run that
stopped half-way is simply repeated. Arrivals at or before the saved progress
are never applied again. The clean table is the stored rows that have not
moved to the error table.

A job reads the rows it applies and, of those stored before, only the arrivals between the
first and the last landing of a revision that it displaces. Resubmissions mostly follow
soon, so a daily job reads recent days, however long the history is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import key_revision, key_stem, utc_date
from frostline.operators.skew import HOT_GROUP_ROWS, join_group_values
from frostline.plans.curation import TAGGED_SQL_COLUMNS, SUPERSEDED_ROWS_SQL, TAGGED_COLUMNS, normalised
from frostline.plans.sql_fragments import feed_ctes
from frostline.session import work_dir
from frostline.sources.tables import is_folder, read_feed


def hadoop_children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "="))


_TAGGED = ", ".join(f"`{c}` {'bigint' if c == 'line_no' else 'string'}" for c in TAGGED_COLUMNS)
STORED_ROWS = f"{_TAGGED}, stem string, code int, arrival bigint"
STORED_ERRORS = f"{_TAGGED}, stem string, code int, arrival bigint, error_at bigint"


@dataclass
class ArrivalCuration:
    spark: SparkSession
    root: str
    hot_rows: int = HOT_GROUP_ROWS

    @property
    def applied_through(self) -> int | None:
        done = hadoop_children(self.spark, f"{self.root}/progress", "through")
        return done[-1] if done else None

    def _landings(self, through: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/landings/through={through}")

    def _stored(self, table: str, schema: str, through: int | None, by: str) -> DataFrame:
        """Stored rows up to ``through``; none where nothing has been written yet."""
        if through is None or not is_folder(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").where(F.col(by) <= through)

    def apply(self, rows: DataFrame, through: int) -> bool:
        """Apply every arrival after the saved progress up to ``through``.

        ``rows`` holds TAGGED_COLUMNS plus ``arrival`` (long); rows of arrivals
        already applied or beyond ``through`` are ignored. Returns False when
        there was nothing left to apply.
        """
        applied = self.applied_through
        if applied is not None and through <= applied:
            return False
        start = applied if applied is not None else -(1 << 62)
        new = (rows.where((F.col("arrival") > start) & (F.col("arrival") <= through))
               .withColumns({"stem": key_stem("registration_number"),
                             "code": F.ascii(key_revision("registration_number"))}))
        self._write_by(new, "arrival", f"{self.root}/rows")

        fresh = self._arrivals(self._arrivals_between(start, through))
        arrived = fresh.where(F.col("registration_number").isNotNull()).select(
            "feed", "stem", "code", F.col("arrival").alias("first_arrival"), F.col("arrival").alias("last_arrival"),
            F.lit(1).cast("long").alias("n_rows"))
        if applied is not None:
            arrived = arrived.unionByName(self._landings(applied))
        landings = arrived.groupBy("feed", "stem", "code").agg(
            F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"),
            F.sum("n_rows").alias("n_rows"))
        landings.write.mode("overwrite").parquet(f"{self.root}/landings/through={through}")

        moved = self._with_error_at(fresh, self._landings(through)).where(F.col("error_at").isNotNull())
        if applied is not None:
            moved = moved.unionByName(self._displaced_rows(applied, through))
        self._write_by(moved, "error_at", f"{self.root}/errors")
        self.spark.createDataFrame([(through,)], "through long").write.mode("overwrite").parquet(
            f"{self.root}/progress/through={through}")
        return True

    @staticmethod
    def _write_by(rows: DataFrame, column: str, path: str) -> None:
        """Replaces the partitions of ``rows``. Their rows are brought together first, as each task would
        otherwise write a small file into every partition; adaptive execution splits large ones."""
        (rows.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(path))

    def _arrivals_between(self, after: int, through: int) -> list[int]:
        return [n for n in hadoop_children(self.spark, f"{self.root}/rows", "arrival") if after < n <= through]

    def _arrivals(self, arrivals: list[int]) -> DataFrame:
        """Stored rows of the given arrivals; no other folder is listed or read."""
        if not arrivals:
            return self.spark.createDataFrame([], STORED_ROWS)
        rows = f"{self.root}/rows"
        return self.spark.read.schema(STORED_ROWS).option("basePath", rows).parquet(*[f"{rows}/arrival={n}" for n in arrivals])

    def _displaced_rows(self, applied: int, through: int) -> DataFrame:
        """Rows that were clean after ``applied`` and leave the clean table by ``through``, with ``error_at``.

        Only a family's greatest revision was clean, so at most one revision per family moves."""
        revision = F.struct("code", "first_arrival", "last_arrival", "n_rows")
        families = self._landings(through).groupBy("feed", "stem").agg(F.collect_list(revision).alias("landings"))
        was_clean = F.array_max(F.filter("landings", lambda x: x["first_arrival"] <= applied))
        higher = F.filter("landings", lambda x: x["code"] > F.col("clean.code"))
        displaced = families.withColumn("clean", was_clean).where("clean is not null").select(
            "feed", "stem", "clean.*", F.array_min(F.transform(higher, lambda x: x["first_arrival"])).alias("error_at"))
        # Hot revisions that stay are listed too: the join below has to know whose rows to spread.
        path = f"{self.root}/displaced/through={through}"
        displaced.where(F.col("error_at").isNotNull() | (F.col("n_rows") > self.hot_rows)).write.mode("overwrite").parquet(path)
        displaced = self.spark.read.parquet(path)

        # How many displaced revisions have rows around an arrival; one row per arrival at most.
        borders = displaced.where("error_at is not null").select(F.explode(F.array(
            F.struct(F.col("first_arrival").alias("arrival"), F.lit(1).alias("step")),
            F.struct((F.col("last_arrival") + 1).alias("arrival"), F.lit(-1).alias("step")))).alias("border"))
        steps = {r.arrival: r.step for r in borders.groupBy("border.arrival").agg(F.sum("border.step").alias("step")).collect()}
        needed, running = [], 0
        for arrival in sorted({*steps, *(stored := set(self._arrivals_between(-(1 << 62), applied)))}):
            running += steps.get(arrival, 0)
            if running and arrival in stored:
                needed.append(arrival)

        rows = self._arrivals(needed).where(F.col("registration_number").isNotNull())
        return join_group_values(rows, displaced, ["feed", "stem", "code"], ["error_at"], "n_rows", self.hot_rows).where(
            F.col("error_at").isNotNull())

    def _with_error_at(self, stored: DataFrame, landings: DataFrame) -> DataFrame:
        """Add ``error_at``: the arrival at which each row leaves the clean table (null: never)."""
        per_family = landings.groupBy("feed", "stem").agg(
            F.collect_list(F.struct("code", "first_arrival")).alias("landings"))
        counts = stored.groupBy("feed", "stem").agg(F.count(F.lit(1)).alias("__n"))
        groups = counts.join(per_family, ["feed", "stem"], "left")
        attached = join_group_values(stored, groups, ["feed", "stem"], ["landings"], "__n", self.hot_rows)
        higher = F.filter("landings", lambda x: x["code"] > F.col("code"))
        displaced_at = F.array_min(F.transform(higher, lambda x: x["first_arrival"]))
        error_at = (F.when(F.col("registration_number").isNull(), F.col("arrival"))
                    .otherwise(F.greatest(F.col("arrival"), displaced_at)))
        return attached.withColumn("error_at", F.when(F.col("registration_number").isNull() |
                                                      displaced_at.isNotNull(), error_at)).drop("landings")

    def clean(self) -> DataFrame:
        """Current rows after the saved progress."""
        through = self.applied_through
        stored = self._stored("rows", STORED_ROWS, through, "arrival")
        if through is None:
            return stored.select(*TAGGED_COLUMNS)
        return self._with_error_at(stored, self._landings(through)).where(
            F.col("error_at").isNull()).select(*TAGGED_COLUMNS)

    def clean_as_of(self, arrival: int) -> DataFrame:
        """The clean table as it stood right after ``arrival`` was applied."""
        through = self.applied_through
        if through is None or arrival > through:
            raise ValueError(f"arrival {arrival} has not been applied")
        stored = self._stored("rows", STORED_ROWS, arrival, "arrival")
        moved = self._with_error_at(stored, self._landings(through))
        return moved.where(F.col("error_at").isNull() | (F.col("error_at") > arrival)).select(*TAGGED_COLUMNS)

    def errors_as_of(self, arrival: int) -> DataFrame:
        """The error table as it stood right after ``arrival`` was applied."""
        return self._stored("errors", STORED_ERRORS, arrival, "error_at").select(*TAGGED_COLUMNS)

    def errors(self) -> DataFrame:
        """Rows moved to the error table up to the saved progress."""
        return self._stored("errors", STORED_ERRORS, self.applied_through, "error_at").select(*TAGGED_COLUMNS)


def tagged_arrivals(spark: SparkSession, tables_dir: str, arrival) -> DataFrame:
    """Normalised rows of both feeds under TAGGED_COLUMNS plus ``arrival``."""
    parts = []
    for spec in (FEED_A, FEED_B):
        rows = normalised(read_feed(spark, tables_dir, spec), spec).withColumn("feed", F.lit(spec.name))
        parts.append(rows.select(*TAGGED_COLUMNS, arrival.alias("arrival")))
    return parts[0].unionByName(parts[1])


# Deliveries are taken in landing order, in batches of one landing week.
DELIVERY_BATCH_SECONDS = 7 * 86_400


def landing_day():
    """Arrival ordinal: the UTC landing day (days since 1970-01-01)."""
    return F.unix_date(utc_date("received_at")).cast("long")


def delivery_batch():
    """Arrival ordinal: the landing week, so deliveries go in landing order, a week per batch."""
    return F.floor(F.unix_seconds("received_at") / F.lit(DELIVERY_BATCH_SECONDS)).cast("long")


def run_in_steps(state: ArrivalCuration, rows: DataFrame, step: int, stop_after: int | None = None) -> int:
    """Apply all arrivals of ``rows`` in order, ``step`` arrivals per job, resuming from
    the saved progress; stop after ``stop_after`` jobs when given. Returns jobs run."""
    bounds = rows.agg(F.min("arrival"), F.max("arrival")).first()
    if bounds[0] is None:
        return 0
    applied = state.applied_through
    through = max(bounds[0] - 1, applied if applied is not None else bounds[0] - 1)
    jobs = 0
    while through < bounds[1] and (stop_after is None or jobs < stop_after):
        through = min(through + step, bounds[1])
        state.apply(rows, through)
        jobs += 1
    return jobs


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables.
# ---------------------------------------------------------------------------

def resume_curation_after_stop(spark: SparkSession, tables_dir: str, batches_per_job: int = 26) -> DataFrame:
    """Curate both feeds incrementally in landing order, in weekly delivery batches,
    saving progress after every job; returns the clean table after all deliveries."""
    state = ArrivalCuration(spark, work_dir(spark, "incremental-curation"))
    run_in_steps(state, tagged_arrivals(spark, tables_dir, delivery_batch()), batches_per_job)
    return state.clean()


def merge_deliveries_into_curated(spark: SparkSession, tables_dir: str, days_per_job: int = 92) -> DataFrame:
    """Merge each landing day's deliveries into standing clean and error tables, in day
    order, moving displaced rows to error; returns the error table after the last day.
    Each job applies a run of days with the same result as applying them one by one."""
    state = ArrivalCuration(spark, work_dir(spark, "daily-merge"))
    run_in_steps(state, tagged_arrivals(spark, tables_dir, landing_day()), days_per_job)
    return state.errors()


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

# After all deliveries the clean table is the batch curation of both feeds.
RESUMED_CLEAN_SQL = (f"WITH {feed_ctes()} SELECT 'A' AS feed, {TAGGED_SQL_COLUMNS} FROM cur_a "
                     f"UNION ALL SELECT 'B' AS feed, {TAGGED_SQL_COLUMNS} FROM cur_b")
# After the last day the error table is what batch curation sets aside.
MERGED_ERRORS_SQL = SUPERSEDED_ROWS_SQL
