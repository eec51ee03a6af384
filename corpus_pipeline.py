"""From raw documents to token ids for training.

Toxic documents go first, so that no copy of one is chosen to stay. Exact and near copies are
removed before sources are weighed, since copies would count as content. The last stage
turns the mixed documents into token ids.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame; ``run`` stores the
result of every stage as a parquet table in the shared checkpoint folder and hands it to
the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from frostline.llm.corpus import read_documents, written


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(documents, toxicity.fit(documents, toxicity.learned_labels(spark, tables_dir)))


def without_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(documents)


def without_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(documents)


def mixed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_copies(documents)


def encoded(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    ranks = byte_bpe.default_ranks()
    return byte_bpe.with_digests(byte_bpe.encode(documents, ranks), ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that training reads, once per time it reads them."""
    rows = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        rows = written(stage(spark, rows, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return rows
