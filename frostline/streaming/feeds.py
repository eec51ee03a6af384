"""Structured Streaming over arriving feed rows.

Each job reads a folder of parquet files as a stream (new files are picked up as
they land), keeps its state in Spark's state store under a checkpoint, and runs
with an ``availableNow`` trigger: it processes everything that has arrived and
stops, and a later run resumes from the checkpoint. Stateful aggregations run in
update mode; each micro-batch's updated groups are written under their batch id
with overwrite, so a batch replayed after a failure replaces its own output and
nothing is counted twice. Final tables are read from those outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B, FeedSpec
from frostline.functions.columns import adjusted_reading, key_revision, key_stem, normalise_feed
from frostline.operators.curve import CurveIndex, lookup_temperature
from frostline.plans.enrichment import supported
from frostline.sources.tables import FEED_TABLES, is_folder, table_path


# Files read per micro-batch, so that a backlog is worked off in steps of bounded size.
MAX_FILES_PER_TRIGGER = 1_000


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job keeps its checkpoint and its output."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def feed_stream(spark: SparkSession, source_dir: str, spec: FeedSpec, pattern: str | None = None,
                max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Rows of one provider's feed as a stream.

    By default that is the feed's landed table in ``source_dir``, be it one file or a folder
    of part files. ``pattern`` selects files of ``source_dir`` by name instead.
    """
    if pattern is None:
        table = table_path(source_dir, FEED_TABLES[spec.name])
        if is_folder(spark, table):
            source_dir, pattern = table, "*.parquet"
        else:
            pattern = table.rsplit("/", 1)[1]
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def _run_to_end(writer, run: StreamRun) -> None:
    query = writer.option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _write_updates(run: StreamRun):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run.output}/batch_id={batch_id}")
    return write


def _keys(stream: DataFrame, spec: FeedSpec) -> DataFrame:
    """Normalised non-null registration numbers with stem and revision, tagged by feed."""
    rows = normalise_feed(stream, spec).where(F.col("registration_number").isNotNull())
    return rows.select(F.lit(spec.name).alias("feed"), "delivery_file", "line_no", "registration_number",
                       "received_at", key_stem("registration_number").alias("stem"),
                       key_revision("registration_number").alias("revision"))


# ---------------------------------------------------------------------------
# Current revision per stem.
# ---------------------------------------------------------------------------

def run_current_revisions(streams: dict, run: StreamRun) -> None:
    """Maintain per (feed, stem, revision) the row count and first and last landing."""
    keyed = [_keys(stream, FEED_A if name == "A" else FEED_B) for name, stream in streams.items()]
    rows = keyed[0] if len(keyed) == 1 else keyed[0].unionByName(keyed[1])
    state = rows.groupBy("feed", "stem", "revision").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    _run_to_end(state.writeStream.outputMode("update").foreachBatch(_write_updates(run)), run)


def current_revisions_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The latest state of every (feed, stem, revision), reduced to one row per stem."""
    updates = spark.read.parquet(run.output)
    latest = updates.groupBy("feed", "stem", "revision").agg(
        F.max("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return latest.groupBy("feed", "stem").agg(
        F.max("revision").alias("current_revision"), F.max_by("n", "revision").alias("n_current_rows"),
        F.sum("n").alias("n_rows"), F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"))


# ---------------------------------------------------------------------------
# Expected temperatures as rows arrive.
# ---------------------------------------------------------------------------

def run_expected_temperatures(streams: dict, index: CurveIndex, run: StreamRun) -> None:
    """Append each arriving supported row with its two expected temperatures (stream-static
    join); the registration number is kept as delivered."""
    parts = []
    for name, stream in streams.items():
        spec = FEED_A if name == "A" else FEED_B
        delivered = stream.withColumn("__delivered_key", F.col("registration_number"))
        rows = supported(normalise_feed(delivered, spec)).withColumns({
            "__liquid": adjusted_reading("liquid_pressure", "refrigerant"),
            "__suction": adjusted_reading("suction_pressure", "refrigerant"),
        })
        rows = lookup_temperature(rows, "__liquid", index, "condenser_desired_temperature")
        rows = lookup_temperature(rows, "__suction", index, "evaporator_desired_temperature")
        parts.append(rows.select(F.lit(name).alias("feed"), "delivery_file", "line_no",
                                 F.col("__delivered_key").alias("registration_number"),
                                 "condenser_desired_temperature", "evaporator_desired_temperature"))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    _run_to_end(out.writeStream.outputMode("append").format("parquet").option("path", run.output), run)


# ---------------------------------------------------------------------------
# Hourly landing counts.
# ---------------------------------------------------------------------------

def run_hourly_landing_counts(streams: dict, run: StreamRun) -> None:
    """Rows per (feed, landing hour, file): tumbling one-hour event-time windows.

    No watermark: every row counts however late it lands, so state is kept per
    (feed, hour, file), which grows with the number of delivered files only.
    """
    parts = [stream.select(F.lit(name).alias("feed"), "delivery_file", "received_at")
             for name, stream in streams.items()]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    counts = rows.groupBy("feed", F.window("received_at", "1 hour"), "delivery_file").agg(
        F.count(F.lit(1)).alias("n"))
    counts = counts.select("feed", F.col("window.start").alias("window_start"), "delivery_file", "n")
    _run_to_end(counts.writeStream.outputMode("update").foreachBatch(_write_updates(run)), run)


def hourly_landing_counts_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    latest = spark.read.parquet(run.output).groupBy("feed", "window_start", "delivery_file").agg(F.max("n").alias("n"))
    return latest.groupBy("feed", "window_start").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))


# ---------------------------------------------------------------------------
# Dropping repeated landings.
# ---------------------------------------------------------------------------

def run_dedup_landings(stream: DataFrame, run: StreamRun) -> None:
    """Keep one row per (delivery_file, line_no).

    Copies of a line are identical, so which copy survives does not matter. No
    watermark is used, so a file that lands again at any later time is still
    recognised; the state holds one key per delivered line.
    """
    deduped = stream.dropDuplicates(["delivery_file", "line_no"])
    _run_to_end(deduped.writeStream.outputMode("append").format("parquet").option("path", run.output), run)
