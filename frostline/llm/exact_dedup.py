"""Exact deduplication of documents by content.

Two texts are equal when they are identical after deleting ASCII white space.
Rows are grouped by a 128-bit hash of that normalised text *and* by the text
itself: the hash spreads and sorts the groups cheaply, and grouping by the text
compares bytes inside each hash group, so texts that merely share a hash stay
apart. Grouping combines map-side, so a group holding a third of all rows
reaches the shuffle as one row per task.

Of each group the row with the longest original text stays, then the one with the
smallest id. Rules for odd input: a null text counts as empty; all empty texts are
equal; a null id loses against any other id; repeated rows with the same id count
separately in ``group_size`` and share one verdict, and
:func:`drop_exact_copies` keeps only one of them; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.corpus import WHITE_SPACE, read_documents, text_or_empty, written


def _keyed(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    body = F.translate(text_or_empty(), WHITE_SPACE, "")
    return documents.select("doc_id", F.char_length(text_or_empty()).alias("chars"), body.alias("body"),
                            F.struct("*").alias("row")).withColumn("key", digest(F.col("body")))


def _preference() -> Column:
    """Smallest for the row that stays."""
    return F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"))


def duplicate_groups(documents: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: doc_id, keep_id (the document that stays for it),
    group_size, kept and text_sha256 (of the normalised text in UTF-8).

    ``digest`` is the grouping hash; any function of the text gives the same result.
    """
    keyed = _keyed(documents, digest).drop("row")
    groups = keyed.groupBy("key", "body").agg(F.count(F.lit(1)).alias("group_size"),
                                              F.min_by("doc_id", _preference()).alias("keep_id"))
    groups = written(groups.select("key", F.sha2("body", 256).alias("text_sha256"), "group_size", "keep_id"),
                     "exact-groups")
    rows = keyed.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    # A plain shuffle join: adaptive execution splits the rows of a hot group.
    return rows.join(groups, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The documents that stay, one row per distinct text, with all their columns."""
    best = _keyed(documents, digest).groupBy("key", "body").agg(F.min_by("row", _preference()).alias("row"))
    return best.select("row.*")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its duplicate group and whether it stays."""
    return duplicate_groups(read_documents(spark, tables_dir))
