"""Pairs of names that differ by a few characters.

Names may differ by up to a tenth of the longer one's length, and by two characters at most. Comparing all
pairs isn't needed: if one name turns into another by d edits and is cut into d + 1 parts, one part at
least stands unchanged in the other name, at most d places away. So names meet by equal parts, and only
those that do are compared. A part is known by its hash, which can bring names
together for nothing but never keep them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
CHARACTERS_PER_EDIT = 10

# Part i of d + 1 of a name with l characters, moved by h places.
_PART = "xxhash64(l, d, i, substring(name, cast(i * l div (d + 1) + h + 1 as int), cast((i + 1) * l div (d + 1) - i * l div (d + 1) as int)))"


def similar_pairs(names: DataFrame) -> DataFrame:
    """(u, v) for every two similar ones of the distinct ``names`` (column name); v is the longer one, and
    pairs of equal length come once."""
    rows = names.select("name", F.length("name").alias("l"))
    parts = rows.select(F.col("name").alias("u"), F.explode(F.expr(
        f"flatten(transform(sequence(1, {MOST_EDITS}), d -> transform(sequence(0, d), i -> transform(array(0), h -> {_PART})[0])))")).alias("part"))
    longer = rows.withColumnsRenamed({"l": "n"}).withColumn("d", F.expr(f"cast(least({MOST_EDITS}, n div {CHARACTERS_PER_EDIT}) as int)")).where("d > 0")
    probes = longer.select(F.col("name").alias("v"), "d", F.explode(F.array_distinct(F.expr(
        "flatten(flatten(transform(sequence(n - d, n), l -> transform(sequence(0, d), i -> transform(sequence(-d, d), h -> " + _PART + ")))))"))).alias("part"))
    met = probes.join(parts, "part").select("u", "v", "d").distinct()
    lengths = F.length("u") - F.length("v")
    return met.where((lengths < 0) | ((lengths == 0) & (F.col("u") < F.col("v")))).where(
        F.levenshtein("u", "v", MOST_EDITS).between(F.lit(0), F.col("d"))).select("u", "v")  # -1: more than that
