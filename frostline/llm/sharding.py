"""Sharding that keeps linked documents together and shards even.

Documents are linked when their texts are equal. Balanced label propagation starts from
a random shard for every document. In each round a document looks at the shards of the
documents it is linked with and wants to go where most of them are; a shard accepts
newcomers only as far as its quota reaches. Links are joined through their group, so a group
of any size costs one row per member and shard, never a pair per link.

What is still uneven or apart is settled at the end: the documents, in the order of their
group's shard (where most of its members have arrived) and group, form one line that is cut
into pieces of equal length. A cut can part at most one group, and a group that is larger
than a shard fills neighbouring shards.

Rules for odd input: a null text counts as empty and is linked with empty texts; a null id
sorts first; repeated rows take a slot each; with fewer documents than shards some
shards stay empty; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.corpus import read_documents, text_or_empty, written

SHARDS = 40
ROUNDS = 3
SLACK = 0.05  # how far a quota may exceed an even share
ROW_OVERHEAD = 16  # bytes that a stored row takes besides its text


def positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position``, counting from 0 in the order of the given columns.

    Range partitioning puts the rows in order piece by piece, and splits even a run of rows
    that share the first columns; only the pieces' counts are summed up in one place."""
    pieces = written(rows.repartitionByRange(*order).withColumn("piece", F.spark_partition_id()), "ordered-pieces")
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).select(
        "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("piece").orderBy(*order))
    return pieces.join(counts, "piece").withColumn("position", F.col("before") + within - 1).drop("piece", "before")


def _draw(column: str):
    """A repeatable number from 0 to 1 for each value."""
    return F.pmod(F.xxhash64(column, F.lit("draw")), F.lit(1 << 20)) / (1 << 20)


def _homes(rows: DataFrame) -> DataFrame:
    """Per link with several rows: how many, and the shard that most of them are in."""
    votes = rows.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy("link").agg(F.sum("n").alias("members"), F.max_by(
        "shard", F.struct("n", F.xxhash64("link", "shard"))).alias("wanted")).where("members > 1")


def propagate(rows: DataFrame, total: int, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Moves the rows' ``shard`` towards that of most rows with the same ``link``."""
    share = total / shards
    for _ in range(rounds):
        wishes = written(rows.join(_homes(rows), "link", "left").withColumn("wanted", F.coalesce("wanted", "shard")), "shard-wishes")
        load = wishes.groupBy("shard").agg(F.count(F.lit(1)).alias("load"))
        demand = wishes.where("wanted <> shard").groupBy("wanted").agg(F.count(F.lit(1)).alias("demand"))
        # One row per shard.
        quota = demand.join(load, demand["wanted"] == load["shard"], "left").select("wanted", (
            F.greatest(F.lit(0.0), share * (1 + SLACK) - F.coalesce("load", F.lit(0))) / F.col("demand")).alias("accepted"))
        # A group moves as a whole, unless it would take a good part of a shard.
        draw = F.when(F.col("members") > share / 10, _draw("doc_id")).otherwise(_draw("link"))
        moves = (F.col("wanted") != F.col("shard")) & (draw < F.col("accepted"))
        rows = wishes.join(F.broadcast(quota), "wanted", "left").withColumn(
            "shard", F.when(moves, F.col("wanted")).otherwise(F.col("shard"))).select(*rows.columns)
    return rows


def assign_shards(documents: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): shards differ by at most one document, and
    slots count from 0 within a shard."""
    text = text_or_empty()
    rows = written(documents.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("link"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")), "shard-rows")
    total = rows.count()
    placed = propagate(rows, total, shards, rounds)
    placed = placed.join(_homes(placed), "link", "left").withColumn("home", F.coalesce("wanted", "shard"))
    line = positions(placed.drop("shard", "wanted", "members"), ["home", "link", "doc_id"])
    # In whole numbers: shard = position * shards div total, and its first position rounded up.
    line = line.withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return line.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - first).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot; ``law`` names what the shards have in equal numbers."""
    return assign_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
