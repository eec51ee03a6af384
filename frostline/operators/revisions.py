"""Latest-revision resolution over versioned registration numbers.

A registration number is a stem plus a one-character revision; rows sharing a
stem form a family. A row is current when its key is present and its revision
is the family's greatest, compared by Unicode code point (Spark compares UTF-8
bytes, which orders the same way). Every row carrying the winning key is
current, duplicates included: ties are kept, never broken.

The family maximum is computed by a map-side-combined ``groupBy`` and attached
back with ``join_group_values``, which splits hot families (one tract stem may
hold a large share of a feed) instead of funnelling them into one task, as a
window over the stem would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import key_compose, key_revision, key_stem
from frostline.operators.skew import HOT_GROUP_ROWS, join_group_values

KEY = "registration_number"


def with_stem_revision(df: DataFrame, key: str = KEY, stem: str = "stem",
                       revision: str = "revision") -> DataFrame:
    """Add the family stem and revision of ``key`` (both null for a null key)."""
    return df.withColumns({stem: key_stem(key), revision: key_revision(key)})


def family_summary(df: DataFrame, key: str = KEY, by: tuple = ()) -> DataFrame:
    """Per family: ``n_rows`` (rows, not distinct revisions), ``max_revision`` and
    ``n_current`` (rows carrying ``max_revision``). Rows with a null key are left out.

    Two aggregations: rows per (stem, revision) first, which reduces a hot family
    to a handful of rows map-side, then per stem over that small result.
    """
    per_revision = (with_stem_revision(df.where(F.col(key).isNotNull()), key)
                    .groupBy(*by, "stem", "revision").agg(F.count(F.lit(1)).alias("n")))
    return per_revision.groupBy(*by, "stem").agg(
        F.sum("n").alias("n_rows"),
        F.max("revision").alias("max_revision"),
        F.max_by("n", "revision").alias("n_current"),
    )


def flag_current(df: DataFrame, key: str = KEY, flag: str = "is_current",
                 hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add a boolean ``flag``: true for current rows, false (never null) otherwise,
    including rows whose key is null.

    Revisions are compared as code points (``ascii`` of the one-character
    revision), which keeps the family maximum a fixed-width hash aggregate.
    """
    rows = df.withColumns({"__stem": key_stem(key), "__code": F.ascii(key_revision(key))})
    families = rows.groupBy("__stem").agg(F.count(F.lit(1)).alias("__n"),
                                          F.max("__code").alias("__max_code"))
    joined = join_group_values(rows, families, ["__stem"], ["__max_code"], "__n", hot_rows)
    current = F.col(key).isNotNull() & (F.col("__code") == F.col("__max_code"))
    return (joined.withColumn(flag, F.coalesce(current, F.lit(False)))
            .drop("__stem", "__code", "__max_code"))


def latest_revision(df: DataFrame, key: str = KEY, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """The current rows: every row carrying its family's greatest revision."""
    return flag_current(df, key, "__current", hot_rows).where("__current").drop("__current")


def superseded(df: DataFrame, key: str = KEY, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Every row that is not current, including rows with a null key."""
    return flag_current(df, key, "__current", hot_rows).where(~F.col("__current")).drop("__current")


def multi_row_families(summary: DataFrame, by: tuple = ()) -> DataFrame:
    """Winning keys of families with more than one row."""
    return summary.where(F.col("n_rows") > 1).select(
        *by, key_compose("stem", "max_revision").alias(KEY))


def single_row_families(summary: DataFrame, by: tuple = ()) -> DataFrame:
    """Keys of families with exactly one row (stem plus that row's revision)."""
    return summary.where(F.col("n_rows") == 1).select(
        *by, key_compose("stem", "max_revision").alias(KEY))


def has_multi_row_family(summary: DataFrame) -> DataFrame:
    """One row: whether any family has more than one row; false for no families."""
    return summary.agg(F.coalesce(F.max(F.col("n_rows") > 1), F.lit(False)).alias("has_multi"))


def join_winning_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (a semi-join: each row at most once,
    columns and order of ``df`` unchanged)."""
    return df.join(keys.select(key).distinct(), key, "left_semi").select(*df.columns)


def except_rows(df: DataFrame, kept: DataFrame) -> DataFrame:
    """Whole-row bag difference, aligned by column name: every row of ``df`` not
    accounted for by a row of ``kept``, duplicates counted."""
    return df.exceptAll(kept.select(*df.columns))
