"""Curve inspection and per-reading audits of the lookup.

A *reading* here is one of the two pressures of an enrichable row (current,
refrigerant exactly R410A or R22): 'liquid' from liquid_pressure and 'suction'
from suction_pressure, parsed and reduced by the refrigerant's offset. The
queries below explain, reading by reading, what the lookup in enrichment does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import adjusted_reading
from frostline.operators.curve import (CurveIndex, attach_segment, build_curve_index, ceiling_knot, floor_knot,
                                       knot_stats, knots_with_neighbours, curve_points)
from frostline.operators.monotone import monotone_fit
from frostline.plans.curation import current_rows
from frostline.plans.enrichment import supported
from frostline.plans.sql_fragments import KNOTS_CTE, feed_ctes, offset_sql, parse_sql
from frostline.sources.tables import read_curve

READING_SOURCES = {"liquid": "liquid_pressure", "suction": "suction_pressure"}


def enrichable_readings(spark: SparkSession, tables_dir: str, keep_missing: bool = False) -> DataFrame:
    """One row per (enrichable row, reading): feed, delivery_file, line_no,
    refrigerant, reading, value. Missing or unparseable readings are dropped
    unless ``keep_missing``."""
    parts = []
    for spec in (FEED_A, FEED_B):
        rows = supported(current_rows(spark, tables_dir, spec))
        pairs = F.array(*[F.struct(F.lit(name).alias("reading"),
                                   adjusted_reading(column, "refrigerant").alias("value"))
                          for name, column in READING_SOURCES.items()])
        parts.append(rows.select(F.lit(spec.name).alias("feed"), "delivery_file", "line_no", "refrigerant",
                                 F.inline(pairs)))
    readings = parts[0].unionByName(parts[1])
    return readings if keep_missing else readings.where(F.col("value").isNotNull())


def _with_segment(readings: DataFrame, index: CurveIndex) -> DataFrame:
    return attach_segment(readings, "value", index, "seg")


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables.
# ---------------------------------------------------------------------------

def curve_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct numeric pressures of the curve in order, with the row-weighted
    mean temperature at each and the neighbouring knots."""
    knots = knots_with_neighbours(knot_stats(curve_points(read_curve(spark, tables_dir))))
    return knots.select("knot", "n_rows", "n_temps", "mean_temp", "prev_knot", "next_knot")


def curve_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knots needing attention: several temperatures or spellings at one pressure,
    or a mean temperature that does not rise over the previous knot's."""
    knots = knots_with_neighbours(knot_stats(curve_points(read_curve(spark, tables_dir))))
    not_rising = F.coalesce(F.col("mean_temp") <= F.col("prev_mean_temp"), F.lit(False))
    return (knots.withColumn("not_rising", not_rising)
            .where((F.col("n_temps") > 1) | (F.col("n_spellings") > 1) | F.col("not_rising"))
            .select("knot", "n_rows", "n_temps", "n_spellings", "mean_temp", "not_rising"))


def asof_floor_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each parsed reading of each enrichable row: the greatest knot at or below
    its offset-adjusted value, null below the curve (no clamping)."""
    index = build_curve_index(read_curve(spark, tables_dir))
    attached = _with_segment(enrichable_readings(spark, tables_dir), index)
    return attached.select("feed", "delivery_file", "line_no", "reading", "value",
                           floor_knot(F.col("value"), F.col("seg_lo"), index).alias("floor_knot"))


def asof_ceiling_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each parsed reading of each enrichable row: the least knot at or above
    its offset-adjusted value, null above the curve (no clamping)."""
    index = build_curve_index(read_curve(spark, tables_dir))
    attached = _with_segment(enrichable_readings(spark, tables_dir), index)
    return attached.select("feed", "delivery_file", "line_no", "reading", "value",
                           ceiling_knot(F.col("value"), F.col("seg_lo"), F.col("seg_hi"), index)
                           .alias("ceiling_knot"))


def bracket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the lookup: every curve row whose temperature enters a reading's
    expected temperature (the knot alone on an exact hit, else both neighbours)."""
    index = build_curve_index(read_curve(spark, tables_dir))
    attached = _with_segment(enrichable_readings(spark, tables_dir), index)
    bracket = F.when(F.col("seg_clamped") == F.col("seg_lo"), F.array("seg_lo")).otherwise(
        F.array("seg_lo", "seg_hi"))
    knots = attached.select("feed", "delivery_file", "line_no", "reading", F.explode(bracket).alias("knot"))
    points = index.points.select(F.col("x").alias("knot"), F.col("y").alias("temp"))
    points = F.broadcast(points) if index.broadcastable else points
    return knots.join(points, "knot").select("feed", "delivery_file", "line_no", "reading", "knot", "temp")


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the curve and the end knot the lookup uses instead."""
    index = build_curve_index(read_curve(spark, tables_dir))
    value = F.col("value")
    side = F.when(value < F.lit(index.x_min), F.lit("below")).when(value > F.lit(index.x_max), F.lit("above"))
    end = F.when(side == "below", F.lit(index.x_min)).otherwise(F.lit(index.x_max))
    return (enrichable_readings(spark, tables_dir).withColumn("side", side).where(F.col("side").isNotNull())
            .select("feed", "delivery_file", "line_no", "reading", "value", "side", end.alias("end_knot")))


def curve_hit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the lookup resolved readings per feed, refrigerant and reading: exact
    knot hits, between knots, below or above the curve, or missing."""
    index = build_curve_index(read_curve(spark, tables_dir))
    attached = _with_segment(enrichable_readings(spark, tables_dir, keep_missing=True), index)
    value = F.col("value")
    below, above = value < F.lit(index.x_min), value > F.lit(index.x_max)
    exact = ~below & ~above & (value == F.col("seg_lo"))

    def count_if(condition):
        return F.count(F.when(condition, F.lit(1))).cast("long")

    return attached.groupBy("feed", "refrigerant", "reading").agg(
        count_if(exact).alias("n_exact"),
        count_if(value.isNotNull() & ~below & ~above & ~exact).alias("n_between"),
        count_if(below).alias("n_below"),
        count_if(above).alias("n_above"),
        count_if(value.isNull()).alias("n_missing"),
    )


def curve_monotone_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curve repaired into a non-decreasing temperature per knot: weighted
    isotonic regression of the knot means, weighted by rows per knot."""
    knots = knot_stats(curve_points(read_curve(spark, tables_dir))).select("knot", "n_rows", "mean_temp")
    return monotone_fit(knots, "knot", "mean_temp", "n_rows", "fitted_temp")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_READINGS_CTE = (
    f"{feed_ctes()}, {KNOTS_CTE}, "
    f"rows AS (SELECT 'A' AS feed, delivery_file, line_no, refrigerant, liquid_pressure, suction_pressure "
    f"FROM cur_a WHERE refrigerant IN ('R410A', 'R22') UNION ALL "
    f"SELECT 'B', delivery_file, line_no, refrigerant, liquid_pressure, suction_pressure "
    f"FROM cur_b WHERE refrigerant IN ('R410A', 'R22')), "
    f"all_readings AS (SELECT feed, delivery_file, line_no, refrigerant, 'liquid' AS reading, "
    f"{offset_sql(parse_sql('liquid_pressure'))} AS value FROM rows UNION ALL "
    f"SELECT feed, delivery_file, line_no, refrigerant, 'suction', "
    f"{offset_sql(parse_sql('suction_pressure'))} FROM rows), "
    f"readings AS (SELECT * FROM all_readings WHERE value IS NOT NULL)")

ASOF_FLOOR_KNOTS_SQL = (
    f"WITH {_READINGS_CTE} SELECT feed, delivery_file, line_no, reading, value, "
    f"(SELECT max(x) FROM knots WHERE x <= value) AS floor_knot FROM readings")

ASOF_CEILING_KNOTS_SQL = (
    f"WITH {_READINGS_CTE} SELECT feed, delivery_file, line_no, reading, value, "
    f"(SELECT min(x) FROM knots WHERE x >= value) AS ceiling_knot FROM readings")

OUT_OF_RANGE_READINGS_SQL = (
    f"WITH {_READINGS_CTE} SELECT feed, delivery_file, line_no, reading, value, "
    f"CASE WHEN value < (SELECT lo FROM ends) THEN 'below' ELSE 'above' END AS side, "
    f"CASE WHEN value < (SELECT lo FROM ends) THEN (SELECT lo FROM ends) ELSE (SELECT hi FROM ends) END AS end_knot "
    f"FROM readings WHERE value < (SELECT lo FROM ends) OR value > (SELECT hi FROM ends)")

BRACKET_ROWS_SQL = (
    f"WITH {_READINGS_CTE}, clamped AS (SELECT *, least(greatest(value, (SELECT lo FROM ends)), "
    f"(SELECT hi FROM ends)) AS vc FROM readings), "
    f"br AS (SELECT *, (SELECT max(x) FROM knots WHERE x <= vc) AS fl, "
    f"(SELECT min(x) FROM knots WHERE x >= vc) AS ce FROM clamped) "
    f"SELECT br.feed, br.delivery_file, br.line_no, br.reading, CAST(p.pressure_liquid_psig AS DOUBLE) AS knot, "
    f"CAST(p.temp_f AS DOUBLE) AS temp FROM br JOIN pt_curve p "
    f"ON CAST(p.pressure_liquid_psig AS DOUBLE) = br.fl OR CAST(p.pressure_liquid_psig AS DOUBLE) = br.ce")

CURVE_HIT_PROFILE_SQL = (
    f"WITH {_READINGS_CTE} SELECT feed, refrigerant, reading, "
    f"count(*) FILTER (WHERE value IN (SELECT x FROM knots)) AS n_exact, "
    f"count(*) FILTER (WHERE value > (SELECT lo FROM ends) AND value < (SELECT hi FROM ends) "
    f"AND value NOT IN (SELECT x FROM knots)) AS n_between, "
    f"count(*) FILTER (WHERE value < (SELECT lo FROM ends)) AS n_below, "
    f"count(*) FILTER (WHERE value > (SELECT hi FROM ends)) AS n_above, "
    f"count(*) FILTER (WHERE value IS NULL) AS n_missing FROM all_readings GROUP BY 1, 2, 3")

_KNOT_TABLE = (
    "kt AS (SELECT CAST(pressure_liquid_psig AS DOUBLE) AS knot, count(*) AS n_rows, "
    "count(DISTINCT CAST(temp_f AS DOUBLE)) AS n_temps, count(DISTINCT pressure_liquid_psig) AS n_spellings, "
    "avg(CAST(temp_f AS DOUBLE)) AS mean_temp FROM pt_curve GROUP BY 1)")

CURVE_KNOTS_SQL = (
    f"WITH {_KNOT_TABLE} SELECT knot, n_rows, n_temps, mean_temp, "
    f"(SELECT max(k2.knot) FROM kt k2 WHERE k2.knot < kt.knot) AS prev_knot, "
    f"(SELECT min(k2.knot) FROM kt k2 WHERE k2.knot > kt.knot) AS next_knot FROM kt")

CURVE_VALIDATION_SQL = (
    f"WITH {_KNOT_TABLE}, v AS (SELECT *, coalesce(mean_temp <= (SELECT k2.mean_temp FROM kt k2 WHERE k2.knot = "
    f"(SELECT max(k3.knot) FROM kt k3 WHERE k3.knot < kt.knot)), false) AS not_rising FROM kt) "
    f"SELECT knot, n_rows, n_temps, n_spellings, mean_temp, not_rising FROM v "
    f"WHERE n_temps > 1 OR n_spellings > 1 OR not_rising")
