"""Streaming alerts for rows that land after a newer revision of their family.

Each micro-batch merges its first landings per (feed, stem, revision) into the
previous version of the landing state, writes the new version under its batch
id, and checks the batch's rows against it. Outputs and state versions are
written with overwrite under the batch id, so a replayed batch rewrites exactly
what it wrote before. Rows are judged against everything landed up to their
batch, which is exact when the stream delivers landings in time order, as a
delivery inbox does; rows within one batch may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators.late_arrivals import first_landings, late_rows, merge_landings
from frostline.streaming.feeds import StreamRun, _run_to_end

ALERT_COLUMNS = ("feed", "delivery_file", "line_no", "registration_number", "received_at", "newer_revision")


def _state_versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("v="))


def run_late_revision_alerts(keyed: DataFrame, run: StreamRun) -> None:
    """``keyed``: streaming rows with feed, delivery_file, line_no, registration_number,
    received_at, stem and revision (null keys already removed)."""
    state_root = f"{run.root}/landings"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in _state_versions(spark, state_root) if v < batch_id]
        current = first_landings(batch)
        if earlier:
            current = merge_landings(spark.read.parquet(f"{state_root}/v={earlier[-1]}"), current)
        current.write.mode("overwrite").parquet(f"{state_root}/v={batch_id}")
        landings = spark.read.parquet(f"{state_root}/v={batch_id}")
        alerts = late_rows(batch, landings).select(*ALERT_COLUMNS)
        alerts.write.mode("overwrite").parquet(f"{run.output}/batch_id={batch_id}")

    _run_to_end(keyed.writeStream.foreachBatch(process), run)


def late_revision_alerts_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.output).select(*ALERT_COLUMNS)
