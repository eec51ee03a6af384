"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires edges towards the
smallest node label of each component until every component is a star around
its smallest label. It needs O(log^2 n) rounds, each a few aggregations and
joins. The per-node minimum is attached to a node's edges with
``join_group_values``, so a hub with millions of neighbours is split across
tasks. Each half-round's edges are written as a parquet table under the
session's checkpoint folder and read back: the lineage stays one round long, a
lost executor costs at most one half-round, and the optimizer sees the real
size of the edge set (carried-over size estimates of joins would otherwise
multiply from round to round).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.skew import HOT_GROUP_ROWS, join_group_values
from frostline.session import work_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _attach_min(edges: DataFrame, neighbours: DataFrame, hot_rows: int) -> DataFrame:
    """Each edge (u, v) with m = min of u and the chosen neighbours of u."""
    per_node = neighbours.groupBy("u").agg(F.min("v").alias("__min_v"), F.count(F.lit(1)).alias("__deg"))
    per_node = per_node.select("u", F.least("u", "__min_v").alias("m"), "__deg")
    degree = edges.groupBy("u").agg(F.count(F.lit(1)).alias("__n"))
    groups = degree.join(per_node.drop("__deg"), "u", "left")
    attached = join_group_values(edges, groups, ["u"], ["m"], "__n", hot_rows)
    return attached.withColumn("m", F.coalesce("m", "u"))


def _large_star(edges: DataFrame, hot_rows: int) -> DataFrame:
    """Connect every neighbour larger than u to the smallest of u and its neighbours."""
    attached = _attach_min(edges, edges, hot_rows)
    return _symmetric(attached.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame, hot_rows: int) -> DataFrame:
    """Connect u and its neighbours not larger than u to the smallest of them."""
    smaller = edges.where(F.col("v") <= F.col("u"))
    attached = _attach_min(smaller, smaller, hot_rows)
    rewired = attached.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        attached.select("u", F.col("m").alias("v")))
    return _symmetric(rewired)


def connected_components(edges: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """(node, component): component is the smallest node label of the node's component.

    ``edges`` has string columns u and v. Runs rounds until a round leaves the
    edge set unchanged.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    current = written(_symmetric(edges), "round=0")
    count = current.count()
    for round_no in itertools.count(1):
        large = written(_large_star(current, hot_rows), f"round={round_no}/large")
        rewired = written(_small_star(large, hot_rows), f"round={round_no}/small")
        # Edges are distinct, so equally many edges of which none is new are the same edges.
        before, count = count, rewired.count()
        settled = count == before and rewired.join(current, ["u", "v"], "left_anti").isEmpty()
        current = rewired
        if settled:
            break
    pointer = current.groupBy("u").agg(F.min("v").alias("v"))
    labelled = nodes.join(pointer, nodes["node"] == pointer["u"], "left")
    return labelled.select("node", F.least(F.col("node"), F.coalesce("v", "node")).alias("component"))
