"""Shared pieces of the corpus operators: reading tables, writing stages, text expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import work_dir
from frostline.sources.tables import read_table

# The six ASCII characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, purpose: str, batch_bytes: int | None = None) -> DataFrame:
    """``df`` as a parquet table in the session's shared checkpoint folder, read back.

    Cuts the lineage: a lost executor costs the tasks it was running, never the
    work before this point. Reading back with the known schema also works for a
    table without rows.

    Where rows are megabytes large, ``batch_bytes`` says after how many bytes a batch for Python is
    closed while the table is written (64 MB by default, held several times over by each task)."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    before = spark.conf.get(BATCH_BYTES)
    if batch_bytes:
        spark.conf.set(BATCH_BYTES, batch_bytes)
    try:
        df.write.parquet(path)
    finally:
        if batch_bytes:
            spark.conf.set(BATCH_BYTES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of maximal runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")
