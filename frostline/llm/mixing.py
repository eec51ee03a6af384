"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words: its share by weight of all words, but
never more than ``MAX_REPEATS`` times what it holds; what a source cannot take is
shared out again by weight. Entropy balancing then looks for document rates that
meet the targets while staying as close as possible (in relative entropy, each word
counting alike) to taking every document once. The solution is an exponential tilt,
``rate = exp(multiplier of the source)``, and the multipliers minimise the convex dual

    sum over sources of  words * exp(m) - target * m.

No document belongs to two sources, so the Hessian is diagonal and each Newton step
updates all sources at once, one row per source.

Rates become whole copies without random drift. Documents of one source and length
are interchangeable, so the rounding is decided on counts per length: first evenly along
the order of length, then corrected from the shortest documents upward until the
rest is less than one document. Which documents of a length get the extra copy follows
a hash of the id. Long runs of equal length are cut into ``PART_ROWS``-sized parts by
that hash, so no source, length or group of copies has to fit in one task.

Rules for odd input: a null text has no words; a missing source is a source of its own
and comes last in order; documents without words follow their source's rate and add
nothing; a source without any words keeps its documents once; repeated rows count each
for itself; an empty table gives an empty mix. Reruns give the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.corpus import read_documents, word_count, written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
NEWTON_STEPS = 60
PART_ROWS = 1_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in order of their name take the weights in turn. Filling the sources that
    reach their limit first, the common level of the others is the greatest level seen.
    The windows run over sources, not documents."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sources.select("*", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
                              (max_repeats * F.col("source_size")).alias("limit"))
    from_here = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled_before = F.sum("limit").over(everything) - F.sum("limit").over(from_here)
    level = (F.sum("source_size").over(everything) - filled_before) / F.sum("weight").over(from_here)
    return weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        *sources.columns, F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _rate() -> Column:
    """exp(m) at the minimum of words * exp(m) - target * m, by Newton's method from m = 0."""
    ratio = F.col("target") / F.col("source_size")
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                             lambda m, _: m - (1 - ratio * F.exp(-m)))
    return F.when(F.col("source_size") == 0, 1.0).when(F.col("target") == 0, 0.0).otherwise(
        F.round(F.exp(multiplier), 12))


def _extra_copies(lengths: DataFrame) -> DataFrame:
    """Adds ``copies`` (for each document) and ``extra`` (documents that get one more) to
    one row per source and length with its number of documents ``n``."""
    order = Window.partitionBy("source_key").orderBy(F.col("size").desc())
    up_to = F.sum("n").over(order)
    share = F.col("rate") - F.floor("rate")
    even = F.floor(share * up_to + 0.5) - F.floor(share * (up_to - F.col("n")) + 0.5)
    rounded = lengths.withColumn("copies", F.floor("rate")).withColumn("extra", even)
    missing = F.col("target") - F.sum(F.col("size") * (F.col("n") * F.col("copies") + F.col("extra"))).over(
        Window.partitionBy("source_key"))
    # Documents of this length that can still change in the direction needed.
    free = F.when(F.col("missing") > 0, F.when(F.col("copies") < F.col("rate"), F.col("n") - F.col("extra")).otherwise(0)
                  ).otherwise(F.col("extra"))
    shortest_first = Window.partitionBy("source_key").orderBy("size")
    corrected = rounded.withColumn("missing", missing).withColumn("free", free)
    left = F.abs("missing") - (F.sum(F.col("free") * F.col("size")).over(shortest_first) - F.col("free") * F.col("size"))
    change = F.greatest(F.lit(0), F.least(F.col("free"), F.floor(left / F.nullif(F.col("size"), F.lit(0)))))
    return corrected.withColumn("change", F.when(F.col("size") > 0, change).otherwise(0)).withColumn(
        "extra", F.col("extra") + F.signum("missing").cast("long") * F.col("change")).drop("missing", "free", "change")


def balanced(rows: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             part_rows: int = PART_ROWS) -> DataFrame:
    """(row, size, source_size, target, copies): each row of ``rows`` as a struct, with
    how often the mix takes it. ``rows`` needs the columns doc_id and source."""
    # A leading mark gives a missing source a key of its own.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    spread = F.xxhash64("doc_id")
    sized = rows.select(F.struct("*").alias("row"), "source", key.alias("source_key"), size.alias("size"),
                        spread.alias("spread"))
    counts = written(sized.groupBy("source", "source_key", "size", F.pmod("spread", F.lit(1 << 20)).alias("slice"))
                     .agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    part = F.pmod("slice", F.lit(total // part_rows + 1)).alias("part")
    parts = counts.groupBy("source", "source_key", "size", part).agg(F.sum("n").alias("n"))

    sources = source_targets(counts.groupBy("source", "source_key").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats).withColumn("rate", _rate())
    lengths = counts.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    lengths = _extra_copies(lengths.join(sources.drop("source"), "source_key")).withColumnRenamed("n", "of")
    # The extra copies of a length, dealt to its parts in proportion to their documents.
    up_to = F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("part")).cast("decimal(19,0)")
    dealt = F.floor(F.col("extra") * up_to / F.col("of")) - F.floor(F.col("extra") * (up_to - F.col("n")) / F.col("of"))
    quotas = parts.drop("source").join(lengths, ["source_key", "size"]).select(
        "source_key", "size", "part", "source_size", "target", "copies", dealt.cast("long").alias("extra"))

    group = ["source_key", "size", "part"]
    place = F.row_number().over(Window.partitionBy(*group).orderBy("spread", "row.doc_id"))
    sized = sized.withColumn("part", F.pmod(F.pmod("spread", F.lit(1 << 20)), F.lit(total // part_rows + 1)))
    return sized.join(quotas, group).withColumn("place", place).select(
        "row", "size", "source_size", "target",
        (F.col("copies") + (F.col("place") <= F.col("extra")).cast("long")).alias("copies"))


def mixed_copies(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    taken = balanced(documents, word_count())
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixture(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size in words, its source's size and target, and words taken."""
    sizes = written(documents.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    return balanced(sizes, F.col("size")).select("row.doc_id", "size", "source_size", "target",
                                                 (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixture(read_documents(spark, tables_dir))
