"""Keep the published table current as delivery files land in an inbox folder.

The inbox is watched with Spark's file stream source, which records in its
checkpoint every file it has read, so each file is read exactly once across
stops and restarts. Each file is read whole and split into numbered lines, then
parsed exactly like the landed raw lines (header by header, malformed lines to
quarantine). Every micro-batch is applied to an ``ArrivalCuration`` state with
the batch id as its arrival, so a family whose winning revision lands later
leaves the published table in that batch. The published table is rewritten per
batch under the batch id; a replayed batch finds its arrival already applied and
rewrites the same table. Every batch costs several jobs and a rewrite of the table, so
a backlog is taken in batches of up to ``MAX_BYTES_PER_TRIGGER``, however many files that is.

Each file travels as one value until it is split, so a single delivery file is
bounded by what one task can hold (Spark's 2 GB value limit); delivered files are
small next to that, and any number of them are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B, PUBLISHED_COLUMNS
from frostline.operators.curve import CurveIndex
from frostline.plans.curation import TAGGED_COLUMNS, normalised
from frostline.plans.deliveries import provider_feeds
from frostline.plans.enrichment import enrich, publish
from frostline.plans.incremental import ArrivalCuration, hadoop_children
from frostline.sources import delivery_files
from frostline.streaming.feeds import StreamRun, _run_to_end


# Bytes of delivery files per micro-batch, unless a number of files is given.
MAX_BYTES_PER_TRIGGER = 4 << 30


def inbox_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``inbox`` (searched recursively) as rows (file_name, content)."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return reader.load(inbox).select(F.col("_metadata.file_path").alias("file_name"),
                                     F.col("value").alias("content"))


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files split into (file_name, line_no, line); the final line break ends the last line."""
    body = F.regexp_replace("content", "\n\\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def tagged_feeds(scanned: DataFrame) -> DataFrame:
    """Scanned rows normalised per provider under TAGGED_COLUMNS."""
    feed_a, feed_b = provider_feeds(scanned)
    parts = [normalised(feed, spec).withColumn("feed", F.lit(spec.name)).select(*TAGGED_COLUMNS)
             for feed, spec in ((feed_a, FEED_A), (feed_b, FEED_B))]
    return parts[0].unionByName(parts[1])


def published_from_state(state: ArrivalCuration, index: CurveIndex) -> DataFrame:
    clean = state.clean()
    enriched = [enrich(clean.where(F.col("feed") == spec.name).select(*spec.curated_columns), spec, index)
                for spec in (FEED_A, FEED_B)]
    return publish(*enriched)


def run_published_stream(spark: SparkSession, inbox: str, index: CurveIndex, run: StreamRun,
                         max_files_per_trigger: int | None = None) -> None:
    state = ArrivalCuration(spark, f"{run.root}/state")

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch)
        rows = tagged_feeds(delivery_files.scan(lines)).withColumn("arrival", F.lit(batch_id).cast("long"))
        delivery_files.quarantine(lines).write.mode("overwrite").parquet(
            f"{run.root}/quarantine/batch_id={batch_id}")
        state.apply(rows, batch_id)
        published_from_state(state, index).write.mode("overwrite").parquet(
            f"{run.output}/batch_id={batch_id}")

    _run_to_end(inbox_stream(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(process), run)


def current_published(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The published table as of the last applied micro-batch."""
    batches = hadoop_children(spark, run.output, "batch_id")
    return spark.read.parquet(f"{run.output}/batch_id={batches[-1]}").select(*PUBLISHED_COLUMNS)
