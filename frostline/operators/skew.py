"""Attaching per-group results back to rows without hot-group stragglers.

Per-group values (a family's greatest revision, a group's count) are computed
with a ``groupBy``, which combines map-side and therefore copes with any group
size. Joining those values back to every row is where a hot group hurts: a plain
shuffle join sends all of its rows to one task.

``join_group_values`` splits groups by size. Groups above ``hot_rows`` rows are
broadcast; there are at most ``total_rows / hot_rows`` of them, so the broadcast
is bounded by construction. Their rows take the value from the broadcast and are
spread over ``ceil(n / hot_rows)`` salt buckets for the remaining shuffle, so no
task receives more than about ``hot_rows`` rows of one group. All other groups
meet their rows in an ordinary shuffle join on the group key. Rows whose key is
null form a group like any other and are spread the same way when numerous.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more rows than this is split across tasks when joined back.
HOT_GROUP_ROWS = 2_000_000
# What tells the rows of a hot group apart. Hashing only these keeps all other columns
# out of the scan unless a query asks for them.
ROW_KEY = ("delivery_file", "line_no")


def join_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], value_cols: list[str],
                      count_col: str, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Left-join ``value_cols`` of ``groups`` (one row per key, with its row count in
    ``count_col``) onto ``rows``. Keys are compared null-safely for hot groups."""
    if hot_rows < 1:
        raise ValueError("hot_rows must be at least 1")
    row_columns = rows.columns
    row_key = [c for c in ROW_KEY if c in row_columns] or row_columns
    hot_key = {k: f"__hot_key_{i}" for i, k in enumerate(keys)}
    hot_value = {v: f"__hot_value_{i}" for i, v in enumerate(value_cols)}

    hot = groups.where(F.col(count_col) > hot_rows).select(
        *[F.col(k).alias(hot_key[k]) for k in keys],
        *[F.col(v).alias(hot_value[v]) for v in value_cols],
        F.ceil(F.col(count_col) / F.lit(hot_rows)).cast("long").alias("__buckets"),
    )
    cold_key = {k: f"__cold_key_{i}" for i, k in enumerate(keys)}
    # The cold salt is zero computed from the data, not the literal 0: a literal is
    # folded into a one-sided filter, the join would be keyed on the group key alone,
    # and every row of a hot group would meet in one task again.
    zero = (F.col(count_col) - F.col(count_col)).cast("long")
    cold = groups.where(F.col(count_col) <= hot_rows).select(
        *[F.col(k).alias(cold_key[k]) for k in keys], *value_cols, zero.alias("__cold_salt"))

    # Keys of both small sides are renamed, so plain column names are unambiguous even
    # when ``groups`` was derived from ``rows``.
    condition = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(hot_key[k])) for k in keys])
    tagged = rows.join(F.broadcast(hot), condition, "left").drop(*hot_key.values())
    spread = F.lit(1) + F.pmod(F.xxhash64(*row_key), F.col("__buckets"))
    tagged = tagged.withColumn("__salt", F.when(F.col("__buckets").isNotNull(), spread)
                               .otherwise(F.lit(0)).cast("long"))

    # Null-safe on both sides keeps the two branches over ``groups`` identical below
    # their filters, so the aggregation feeding them is computed once and reused.
    cold_condition = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(cold_key[k])) for k in keys])
    joined = tagged.join(cold, cold_condition & (F.col("__salt") == F.col("__cold_salt")), "left")
    merged = {v: F.coalesce(F.col(hot_value[v]), F.col(v)) for v in value_cols}
    return joined.select(*[F.col(c) for c in row_columns],
                         *[merged[v].alias(v) for v in value_cols])
