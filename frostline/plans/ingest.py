"""Exactly-once ingestion of delivered raw files into provider landing tables.

A run first *plans*: files not yet registered are assigned, in name order, to
new numbered batches, and the plan is written to the registry before any data.
It then *loads* all planned batches that are not committed, in one job however many
they are: their lines are parsed, well-formed rows are written to the landing table
(partitioned by provider) and malformed lines to the quarantine table, both into a
folder of the load with overwrite, and one commit marker is written last. A file
therefore belongs to exactly one batch and a batch to one committed load; a load
interrupted half-way is done again whole by the next run, and a committed batch is
never loaded again.

Layout under the landing root, where ``n`` is the first batch of a load::

    registry/batch=<b>      planned files of batch b
    rows/batch=<n>/provider=<A|B>
    quarantine/batch=<n>
    committed/batch=<n>     marker written after the load's data; names its last batch
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.session import work_dir
from frostline.sources import delivery_files
from frostline.sources.tables import read_feed_files

LANDING_COLUMNS = ("file_name", "line_no", "provider") + delivery_files.SCANNED_COLUMNS


def _batches(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))


@dataclass
class FileIngest:
    spark: SparkSession
    root: str
    files_per_batch: int = 64

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def planned(self) -> list[int]:
        return _batches(self.spark, self._path("registry"))

    def _loads(self) -> dict[int, int]:
        """First and last batch of every committed load."""
        if not _batches(self.spark, self._path("committed")):
            return {}
        loads = self.spark.read.schema("through int, batch int").parquet(self._path("committed"))
        return {r.batch: r.through for r in loads.select("batch", F.coalesce("through", "batch").alias("through")).collect()}

    def committed(self) -> list[int]:
        return sorted(b for first, last in self._loads().items() for b in range(first, last + 1))

    def plan(self, feed_files: DataFrame) -> list[int]:
        """Register files not seen before into new batches; returns the new batch numbers."""
        planned = self.planned()
        files = feed_files.select("file_name").distinct()
        if planned:
            known = self.spark.read.parquet(self._path("registry")).select("file_name")
            files = files.join(known, "file_name", "left_anti")
        start = (planned[-1] + 1) if planned else 0
        # File names only: one row per delivered file, ordered to give stable batch numbers.
        order = Window.orderBy("file_name")
        batch = F.lit(start) + F.floor((F.row_number().over(order) - 1) / F.lit(self.files_per_batch))
        plan = files.withColumn("batch", batch.cast("int"))
        plan.write.mode("append").partitionBy("batch").parquet(self._path("registry"))
        return [b for b in self.planned() if b >= start]

    def load(self, feed_files: DataFrame, first: int, through: int) -> None:
        """Parse and write the planned batches ``first`` to ``through``, then commit them together."""
        files = self.spark.read.schema("file_name string, batch int").parquet(self._path("registry")).where(
            F.col("batch").between(first, through))
        lines = feed_files.join(files.select("file_name"), "file_name", "left_semi")
        (delivery_files.scan(lines).write.mode("overwrite").partitionBy("provider")
         .parquet(f"{self._path('rows')}/batch={first}"))
        delivery_files.quarantine(lines).write.mode("overwrite").parquet(f"{self._path('quarantine')}/batch={first}")
        self.spark.createDataFrame([(through,)], "through int").write.mode("overwrite").parquet(
            f"{self._path('committed')}/batch={first}")

    def run(self, feed_files: DataFrame, stop_after: int | None = None) -> int:
        """Plan new files, then load the planned batches not yet committed, the first
        ``stop_after`` of them when given; returns the batches loaded."""
        self.plan(feed_files)
        done = set(self.committed())
        # Batches are committed in order, so those that are left follow each other.
        pending = [b for b in self.planned() if b not in done][:stop_after]
        if pending:
            self.load(feed_files, pending[0], pending[-1])
        return len(pending)

    def landing(self) -> DataFrame:
        """Rows of committed loads only."""
        schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LANDING_COLUMNS)
        committed = sorted(self._loads())
        if not committed:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self._path("rows")).parquet(
            *[f"{self._path('rows')}/batch={b}" for b in committed])
        return rows.select(*LANDING_COLUMNS)


def ingest_feed_files(spark: SparkSession, tables_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Append newly delivered raw files to the provider landing tables exactly once.
    Runs the ingestion, then runs it again as a rerun would (loading nothing), and
    returns the landing rows."""
    ingest = FileIngest(spark, work_dir(spark, "ingest"), files_per_batch)
    lines = read_feed_files(spark, tables_dir)
    ingest.run(lines)
    ingest.run(lines)
    return ingest.landing()
