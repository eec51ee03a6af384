"""Expected temperatures on each refrigerant's own curve.

The lookup is that of ``operators.curve`` with the refrigerant as a further join key: a
reading finds the segment between two knots through equal-width bins of its curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import parse_decimal
from frostline.plans.curation import current_rows
from frostline.plans.sql_fragments import feed_ctes, parse_sql
from frostline.sources.tables import read_table


def curve_segments(curve: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(spans, segments). Spans: each curve's first and last knot and bin width. Segments:
    per curve and bin, neighbouring knots with the mean at the lower one and over both."""
    points = curve.select(F.col("refrigerant").alias("curve"), F.trim("pressure_liquid_psig").cast("double").alias("lo"),
                          F.trim("temp_f").cast("double").alias("y"))
    knots = points.groupBy("curve", "lo").agg(F.sum("y").alias("total"), F.count("y").alias("n"))
    spans = knots.groupBy("curve").agg(F.min("lo").alias("first"), F.max("lo").alias("last"), F.count(F.lit(1)).alias("knots"))
    spans = spans.withColumn("width", F.greatest((F.col("last") - F.col("first")) / F.col("knots"), F.lit(1e-9))).drop("knots")
    after = Window.partitionBy("curve").orderBy("lo")
    ordered = knots.withColumns({"hi": F.lead("lo").over(after), "next_total": F.lead("total").over(after), "next_n": F.lead("n").over(after)})
    bin_of = lambda c: F.floor((F.col(c) - F.col("first")) / F.col("width")).cast("long")
    segments = ordered.join(spans, "curve").select(
        "curve", F.explode(F.sequence(bin_of("lo"), F.coalesce(bin_of("hi"), bin_of("lo")))).alias("bin"), "lo", "hi",
        (F.col("total") / F.col("n")).alias("at_lo"),
        ((F.col("total") + F.col("next_total")) / (F.col("n") + F.col("next_n"))).alias("between"))
    return spans, segments


def curve_per_refrigerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current inspections of every refrigerant that has a curve, with the temperatures
    their pressures imply on it."""
    spans, segments = curve_segments(read_table(spark, tables_dir, "refrigerant_curve"))
    columns = ("delivery_file", "line_no", "registration_number", "refrigerant", "liquid_pressure", "suction_pressure")
    parts = [current_rows(spark, tables_dir, s).select(F.lit(s.name).alias("feed"), *columns) for s in (FEED_A, FEED_B)]
    rows = parts[0].unionByName(parts[1]).join(spans, F.col("refrigerant") == F.col("curve")).drop("curve")
    for reading, out in (("liquid_pressure", "condenser_desired_temperature"), ("suction_pressure", "evaporator_desired_temperature")):
        value = parse_decimal(reading)
        rows = rows.withColumn("x", F.when(value.isNotNull(), F.least(F.greatest(value, "first"), "last")))
        rows = rows.withColumn("x_bin", F.floor((F.col("x") - F.col("first")) / F.col("width")).cast("long"))
        inside = (F.col("refrigerant") == F.col("curve")) & (F.col("x_bin") == F.col("bin")) & (F.col("lo") <= F.col("x")) & (
            F.col("hi").isNull() | (F.col("x") < F.col("hi")))
        rows = rows.join(segments, inside, "left").withColumn(
            out, F.when(F.col("x") == F.col("lo"), F.col("at_lo")).otherwise(F.col("between"))).drop(*segments.columns, "x", "x_bin")
    return rows.select("feed", *columns[:4], "condenser_desired_temperature", "evaporator_desired_temperature")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

def _looked_up(reading: str) -> str:
    """Mean over the curve rows at the nearest knots on both sides of the clamped reading."""
    curve = "FROM c WHERE c.refrigerant = r.refrigerant"
    x = f"least(greatest({parse_sql(reading)}, (SELECT min(k) {curve})), (SELECT max(k) {curve}))"
    return (f"(SELECT avg(t) {curve} AND k IN ((SELECT max(k) {curve} AND k <= {x}), (SELECT min(k) {curve} AND k >= {x})) "
            f"AND {parse_sql(reading)} IS NOT NULL)")


CURVE_PER_REFRIGERANT_SQL = (
    f"WITH {feed_ctes()}, c AS (SELECT refrigerant, CAST(trim(pressure_liquid_psig) AS DOUBLE) AS k, CAST(trim(temp_f) AS DOUBLE) AS t "
    f"FROM refrigerant_curve), r AS (SELECT 'A' AS feed, delivery_file, line_no, registration_number, refrigerant, liquid_pressure, "
    f"suction_pressure FROM cur_a UNION ALL SELECT 'B', delivery_file, line_no, registration_number, refrigerant, liquid_pressure, "
    f"suction_pressure FROM cur_b) SELECT feed, delivery_file, line_no, registration_number, refrigerant, "
    f"{_looked_up('liquid_pressure')} AS condenser_desired_temperature, {_looked_up('suction_pressure')} AS evaporator_desired_temperature "
    f"FROM r WHERE refrigerant IN (SELECT refrigerant FROM c)")
