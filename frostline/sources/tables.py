"""Readers for the landed tables.

The landed feeds and the curve are parquet tables named ``inspection_feed_a``,
``inspection_feed_b``, ``pt_curve`` and ``feed_files`` under one folder. Reads
stay lazy so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.feeds import FeedSpec

FEED_TABLES = {"A": "inspection_feed_a", "B": "inspection_feed_b"}
CURVE_TABLE = "pt_curve"
FEED_FILES_TABLE = "feed_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(folder) and files.getFileStatus(folder).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """One provider's landed rows: landing columns plus provider columns, all text."""
    return read_table(spark, tables_dir, FEED_TABLES[spec.name])


def read_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pressure/temperature curve as delivered (text columns)."""
    return read_table(spark, tables_dir, CURVE_TABLE)


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivered CSV lines: (file_name, line_no, line)."""
    return read_table(spark, tables_dir, FEED_FILES_TABLE)
