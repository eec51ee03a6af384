"""Core numbers of a graph with weighted links.

The k-group is the largest set of nodes whose links within the set add up to at least k at every
node; a node's core number is the greatest k whose group holds it. Every node starts
from the weight of all its links and lowers its number to the greatest k that its neighbours with
numbers of k or more still support. When nothing changes, the numbers are the core numbers
(Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013).

A round is a join and an aggregate that combines a node's neighbours by their number first, so a node with
very many links reaches a task as one row per number. Each round's numbers are stored.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import work_dir


def core_numbers(links: DataFrame) -> DataFrame:
    """(node, total_weight, core) for ``links`` (u, v, weight), each pair of nodes given once."""
    spark, root = links.sparkSession, work_dir(links.sparkSession, "cores")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    ways = written(links.select(F.col("u").alias("node"), F.col("v").alias("other"), "weight").unionByName(
        links.select(F.col("v").alias("node"), F.col("u").alias("other"), "weight")), "links")
    numbers = written(ways.groupBy("node").agg(F.sum("weight").alias("total_weight")).withColumn("core", F.col("total_weight")), "round=0")
    left = numbers.agg(F.sum("core")).first()[0]
    stronger = Window.partitionBy("node").orderBy(F.desc("number"))
    for step in count(1):
        support = ways.join(numbers.select(F.col("node").alias("other"), F.col("core").alias("number")), "other").groupBy(
            "node", "number").agg(F.sum("weight").alias("weight"))
        lowered = support.withColumn("supported", F.least("number", F.sum("weight").over(stronger))).groupBy("node").agg(F.max("supported").alias("supported"))
        numbers = written(numbers.join(lowered, "node").select("node", "total_weight", F.least("core", "supported").alias("core")), f"round={step}")
        before, left = left, numbers.agg(F.sum("core")).first()[0]
        if left == before:  # numbers only ever fall
            return numbers
