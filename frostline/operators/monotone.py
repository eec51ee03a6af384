"""Weighted isotonic regression over a column of any length.

Neighbouring values that fall are pooled into blocks with their weighted mean until no block is
lower than the one before it. The order of pooling doesn't matter, so the values are cut into
ranges that are pooled side by side. What is left are blocks; while one of them is
lower than the last block of the range before, the blocks are cut into new ranges, half a
range further on, and pooled again. A falling series shrinks by the size of a range in every
round, and a mostly rising one only has its borders to settle.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import work_dir

RANGE_ROWS = 100_000
BLOCK = "first double, last double, weight double, mean double, range int"


def pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pools falling neighbours of one range."""
    kept: list[tuple] = []
    for first, last, weight, mean in blocks.sort_values("first")[["first", "last", "weight", "mean"]].itertuples(index=False):
        while kept and kept[-1][3] > mean:
            before = kept.pop()
            total = before[2] + weight
            first, weight, mean = before[0], total, (before[3] * before[2] + mean * weight) / total
        kept.append((first, last, weight, mean))
    return pd.DataFrame(kept, columns=["first", "last", "weight", "mean"]).assign(range=np.int32(blocks["range"].iloc[0]))


def _borders(rows: DataFrame, column: str, range_rows: int, shift: float) -> list[float]:
    """Values that cut the rows into ranges of about ``range_rows``."""
    ranges = -(-rows.count() // range_rows)
    shares = [(i + shift) / ranges for i in range(ranges) if 0 < i + shift < ranges]
    return sorted(set(rows.approxQuantile(column, shares, 0.1 / ranges))) if ranges > 1 else []


def _range_of(column: str, borders: list[float]) -> Column:
    listed = F.array(*map(F.lit, borders)) if borders else F.array().cast("array<double>")
    return F.size(F.filter(listed, lambda b: b <= F.col(column))).cast("int")


def monotone_fit(rows: DataFrame, x: str, y: str, weight: str, out: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``rows`` (one per value of ``x``) with ``out``: the non-decreasing values nearest to ``y`` by weighted squares."""
    root, spark = work_dir(rows.sparkSession, "monotone-fit"), rows.sparkSession
    blocks = rows.select(F.col(x).alias("first"), F.col(x).alias("last"), F.col(weight).cast("double").alias("weight"), F.col(y).alias("mean"))
    for number in count():
        borders = _borders(blocks, "first", range_rows, number % 2 / 2)
        pooled = blocks.withColumn("range", _range_of("first", borders)).groupBy("range").applyInPandas(pool, BLOCK)
        pooled.write.parquet(f"{root}/round={number}")
        blocks = spark.read.schema(BLOCK).parquet(f"{root}/round={number}")
        ends = blocks.groupBy("range").agg(F.min_by("mean", "first").alias("lowest"), F.max_by("mean", "first").alias("highest"))
        before = F.lag("highest").over(Window.orderBy("range"))  # one row per range
        if ends.withColumn("before", before).where("before > lowest").isEmpty():
            break
        blocks = blocks.drop("range")
    # Each value finds its block in its own range of x.
    borders = _borders(rows, x, range_rows, 0)
    touched = F.explode(F.sequence(_range_of("first", borders), _range_of("last", borders)))
    single = blocks.where("first = last").select(F.col("first").alias("__at"), F.col("mean").alias("__own"))
    wide = blocks.where("first < last").select(F.col("first").alias("__first"), F.col("last").alias("__last"), F.col("mean").alias("__pooled"), touched.alias("__range"))
    inside = (F.col("__range") == _range_of(x, borders)) & F.col(x).between(F.col("__first"), F.col("__last"))
    return rows.join(single, F.col(x) == F.col("__at"), "left").join(wide, inside, "left").select(
        *rows.columns, F.coalesce("__own", "__pooled").alias(out))
