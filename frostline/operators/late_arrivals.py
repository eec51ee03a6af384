"""Rows that land after a higher revision of their family has already landed.

Landings are kept per (feed, stem, revision) as the first time that revision
landed: at most one entry per revision character, however many rows a family
has. Each row is checked against its family's landings with higher-order
functions over that short list, attached with ``join_group_values`` so that a
hot family is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.skew import HOT_GROUP_ROWS, join_group_values


def first_landings(rows: DataFrame) -> DataFrame:
    """(feed, stem, revision, first_at): when each revision of each family first landed."""
    return rows.groupBy("feed", "stem", "revision").agg(F.min("received_at").alias("first_at"))


def merge_landings(*landings: DataFrame) -> DataFrame:
    merged = landings[0]
    for more in landings[1:]:
        merged = merged.unionByName(more)
    return merged.groupBy("feed", "stem", "revision").agg(F.min("first_at").alias("first_at"))


def late_rows(rows: DataFrame, landings: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Rows (feed, stem, revision, received_at, ...) for which some greater revision of the
    same family landed strictly earlier, with ``newer_revision``: the greatest revision
    of the family landed strictly before the row."""
    per_family = landings.groupBy("feed", "stem").agg(
        F.collect_list(F.struct("revision", "first_at")).alias("landings"))
    counts = rows.groupBy("feed", "stem").agg(F.count(F.lit(1)).alias("__n"))
    groups = counts.join(per_family, ["feed", "stem"], "left")
    attached = join_group_values(rows, groups, ["feed", "stem"], ["landings"], "__n", hot_rows)
    earlier = F.filter("landings", lambda landing: landing["first_at"] < F.col("received_at"))
    newer = F.array_max(F.transform(earlier, lambda landing: landing["revision"]))
    return (attached.withColumn("newer_revision", newer).drop("landings")
            .where(F.col("newer_revision") > F.col("revision")))
