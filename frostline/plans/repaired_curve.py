"""Publishing on a curve whose temperature never falls as pressure rises.

Expected temperatures from a curve with falling stretches mislead: a higher pressure then seems to
mean a colder condenser. The published table is written anew on the repaired curve, and the
inspections whose expected temperatures change are listed with both values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEEDS
from frostline.operators.curve import CurveIndex, index_of_knots, lookup_temperature
from frostline.plans.curation import current_rows
from frostline.plans.curve_audit import curve_monotone_fit
from frostline.plans.enrichment import curve_index, enrich, publish
from frostline.functions.columns import adjusted_reading
from frostline.session import work_dir

SAME = 1e-6  # degrees


def repaired_index(spark: SparkSession, tables_dir: str) -> CurveIndex:
    """Lookup on the monotone fit of the curve."""
    fitted = curve_monotone_fit(spark, tables_dir)
    return index_of_knots(fitted.select("knot", "n_rows", (F.col("fitted_temp") * F.col("n_rows")).alias("sum_temp"), F.col("fitted_temp").alias("mean_temp")))


def changed_temperatures(enriched: DataFrame, repaired: CurveIndex) -> DataFrame:
    """Enriched rows whose expected temperatures differ on the repaired curve."""
    rows = enriched.withColumns({"__liquid": adjusted_reading("liquid_pressure", "refrigerant"),
                                 "__suction": adjusted_reading("suction_pressure", "refrigerant")})
    rows = lookup_temperature(rows, "__liquid", repaired, "new_condenser_temperature")
    rows = lookup_temperature(rows, "__suction", repaired, "new_evaporator_temperature")
    old = {"condenser": F.col("condenser_desired_temperature"), "evaporator": F.col("evaporator_desired_temperature")}
    differs = reduce(lambda a, b: a | b, [F.coalesce(F.abs(value - F.col(f"new_{name}_temperature")) > SAME, F.lit(False)) for name, value in old.items()])
    return rows.where(differs).select(
        "data_source", "delivery_file", "line_no", "registration_number", old["condenser"].alias("old_condenser_temperature"),
        "new_condenser_temperature", old["evaporator"].alias("old_evaporator_temperature"), "new_evaporator_temperature")


def republish_on_repaired_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the published table on the repaired curve; returns the inspections that it changes."""
    delivered, repaired = curve_index(spark, tables_dir), repaired_index(spark, tables_dir)
    current = {name: current_rows(spark, tables_dir, spec) for name, spec in FEEDS.items()}
    publish(*(enrich(rows, FEEDS[name], repaired) for name, rows in current.items())).write.parquet(work_dir(spark, "published-on-repaired-curve"))
    return reduce(DataFrame.unionByName, [changed_temperatures(enrich(rows, FEEDS[name], delivered), repaired) for name, rows in current.items()])
