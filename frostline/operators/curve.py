"""Pressure/temperature curve and the bracket lookup.

The curve is reduced to one row per knot (a distinct numeric pressure) holding
the sum and count of its temperatures. Consecutive knots form segments
``[lo, hi)``; the last segment is the top knot alone. A value inside the curve
falls in exactly one segment. Its expected temperature is the row-weighted mean
at ``lo`` on an exact hit, otherwise the row-weighted mean over the rows of
``lo`` and ``hi`` together: a bracket mean, not an interpolation.

Finding the segment is a range join. To keep it a hash join, segments are cut
into equal-width bins over the curve's span and a value probes only its own
bin. The binned segment table has about twice as many rows as the curve has
knots and is broadcast when the knot count is within ``BROADCAST_MAX_KNOTS``;
beyond that it is joined by a shuffle on the bin instead.

Building the index runs one small aggregate over the curve (its span and knot
count); the knot-neighbour window has no partition key, so it sorts the knots in one
task, on disk where they don't fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast the binned segments up to this many knots (about 2 rows and ~50 bytes per knot).
BROADCAST_MAX_KNOTS = 2_000_000


def curve_points(curve: DataFrame, x: str = "pressure_liquid_psig", y: str = "temp_f") -> DataFrame:
    """The curve's two columns as doubles (``x``, ``y``), plus the pressure text as ``x_text``.

    Other columns are ignored. A malformed number fails the cast under ANSI mode.
    """
    return curve.select(F.trim(F.col(x)).cast("double").alias("x"),
                        F.trim(F.col(y)).cast("double").alias("y"),
                        F.col(x).alias("x_text"))


def knot_stats(points: DataFrame) -> DataFrame:
    """One row per knot: n_rows, sum_temp, n_temps (distinct temperatures), n_spellings, mean_temp."""
    return points.groupBy(F.col("x").alias("knot")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("y").alias("sum_temp"),
        F.count_distinct("y").alias("n_temps"),
        F.count_distinct("x_text").alias("n_spellings"),
        F.avg("y").alias("mean_temp"),
    )


def knots_with_neighbours(knots: DataFrame) -> DataFrame:
    """Knots plus prev_knot/next_knot and the neighbours' sums and counts, in knot order."""
    w = Window.orderBy("knot")
    return knots.withColumns({
        "prev_knot": F.lag("knot").over(w),
        "next_knot": F.lead("knot").over(w),
        "prev_mean_temp": F.lag("mean_temp").over(w),
        "next_sum_temp": F.lead("sum_temp").over(w),
        "next_n_rows": F.lead("n_rows").over(w),
    })


@dataclass
class CurveIndex:
    points: DataFrame | None  # x, y, x_text: every curve row
    knots: DataFrame       # knot statistics with neighbours
    segments: DataFrame    # bin, lo, hi, at_lo, between
    x_min: float
    x_max: float
    width: float
    n_knots: int

    @property
    def broadcastable(self) -> bool:
        return self.n_knots <= BROADCAST_MAX_KNOTS

    def bin_of(self, value: Column) -> Column:
        return F.floor((value - F.lit(self.x_min)) / F.lit(self.width)).cast("long")

    def clamp(self, value: Column) -> Column:
        """Move a value into [x_min, x_max]; null stays null."""
        return F.when(value.isNotNull(),
                      F.least(F.greatest(value, F.lit(self.x_min)), F.lit(self.x_max)))

    def _small(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcastable else df


def build_curve_index(curve: DataFrame, x: str = "pressure_liquid_psig", y: str = "temp_f") -> CurveIndex:
    points = curve_points(curve, x, y)
    return index_of_knots(knot_stats(points), points)


def index_of_knots(knots: DataFrame, points: DataFrame | None = None) -> CurveIndex:
    """The index over a table of knots with ``n_rows``, ``sum_temp`` and ``mean_temp``."""
    span = knots.agg(F.min("knot").alias("lo"), F.max("knot").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    if span["n"] == 0:
        raise ValueError("the curve has no knots")
    x_min, x_max, n = float(span["lo"]), float(span["hi"]), int(span["n"])
    width = (x_max - x_min) / n if x_max > x_min else 1.0
    ordered = knots_with_neighbours(knots)
    index = CurveIndex(points, ordered, None, x_min, x_max, width, n)

    lo, hi = F.col("knot"), F.col("next_knot")
    between = (F.col("sum_temp") + F.col("next_sum_temp")) / (F.col("n_rows") + F.col("next_n_rows"))
    first_bin = index.bin_of(lo)
    last_bin = F.coalesce(index.bin_of(hi), first_bin)
    index.segments = ordered.select(
        F.explode(F.sequence(first_bin, last_bin)).alias("bin"),
        lo.alias("lo"), hi.alias("hi"),
        F.col("mean_temp").alias("at_lo"),
        F.coalesce(between, F.col("mean_temp")).alias("between"),
    )
    return index


def attach_segment(df: DataFrame, value: str, index: CurveIndex, prefix: str) -> DataFrame:
    """Attach ``{prefix}_lo``, ``{prefix}_hi``, ``{prefix}_at_lo`` and ``{prefix}_between``
    of the segment holding the clamped ``value``; all null when the value is null."""
    clamped, bin_col = f"{prefix}_clamped", f"{prefix}_probe_bin"
    probe = df.withColumns({clamped: index.clamp(F.col(value))})
    probe = probe.withColumn(bin_col, index.bin_of(F.col(clamped)))
    seg = index.segments.select(*[F.col(c).alias(f"{prefix}_{c}") for c in index.segments.columns])
    value, lo, hi = F.col(clamped), F.col(f"{prefix}_lo"), F.col(f"{prefix}_hi")
    condition = (F.col(bin_col) == F.col(f"{prefix}_bin")) & (lo <= value) & ((value < hi) | hi.isNull())
    return probe.join(index._small(seg), condition, "left").drop(bin_col, f"{prefix}_bin")


def bracket_mean(prefix: str) -> Column:
    """Expected temperature from an attached segment: mean at ``lo`` on an exact hit,
    otherwise the row-weighted mean over ``lo`` and ``hi``."""
    clamped = F.col(f"{prefix}_clamped")
    return F.when(clamped == F.col(f"{prefix}_lo"), F.col(f"{prefix}_at_lo")).otherwise(
        F.col(f"{prefix}_between"))


def lookup_temperature(df: DataFrame, value: str, index: CurveIndex, out: str) -> DataFrame:
    """Add ``out``: the expected temperature of the numeric column ``value`` (null stays null)."""
    prefix = f"__{out}"
    attached = attach_segment(df, value, index, prefix)
    helper = [c for c in attached.columns if c.startswith(prefix + "_")]
    return attached.withColumn(out, bracket_mean(prefix)).drop(*helper)


def floor_knot(value: Column, lo: Column, index: CurveIndex) -> Column:
    """Greatest knot at or below ``value``; null below the curve. ``lo`` is the attached segment start."""
    return (F.when(value < F.lit(index.x_min), F.lit(None).cast("double"))
            .when(value > F.lit(index.x_max), F.lit(index.x_max)).otherwise(lo))


def ceiling_knot(value: Column, lo: Column, hi: Column, index: CurveIndex) -> Column:
    """Least knot at or above ``value``; null above the curve."""
    return (F.when(value > F.lit(index.x_max), F.lit(None).cast("double"))
            .when(value < F.lit(index.x_min), F.lit(index.x_min))
            .when(value == lo, lo).otherwise(hi))
