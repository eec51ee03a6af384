import pyarrow as pa

from pyspark.sql import functions as F

from frostline.llm.corpus import BATCH_BYTES, written


def test_large_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

    before = spark.conf.get(BATCH_BYTES)
    large = spark.range(0, 12, 1, 1).select(F.repeat(F.lit("x"), F.lit(1_000_000)).alias("text"))
    rows = [r.rows for r in written(large.mapInArrow(sizes, "rows long"), "batches", 2_000_000).collect()]
    assert sum(rows) == 12 and max(rows) <= 3
    assert spark.conf.get(BATCH_BYTES) == before
