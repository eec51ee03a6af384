"""Enrichment and publishing.

Current rows with a supported refrigerant get two expected temperatures: the
condenser temperature from the liquid-line pressure and the evaporator
temperature from the suction pressure, each looked up on its own after the
refrigerant's offset is subtracted. Both feeds are then stacked by column name
into one source-tagged published table.

Both lookups are broadcast hash joins against the binned curve, so enrichment
adds no shuffle to curation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B, PUBLISHED_COLUMNS, SUPPORTED_REFRIGERANTS, FeedSpec
from frostline.functions.columns import adjusted_reading
from frostline.operators.curve import CurveIndex, build_curve_index, lookup_temperature
from frostline.plans.curation import current_rows
from frostline.plans.sql_fragments import published_ctes
from frostline.sources.tables import read_curve


def supported(df: DataFrame) -> DataFrame:
    """Rows whose refrigerant is exactly one of the supported ones."""
    return df.where(F.col("refrigerant").isin(*SUPPORTED_REFRIGERANTS))


def enrich(clean: DataFrame, spec: FeedSpec, index: CurveIndex, keep: tuple = ()) -> DataFrame:
    """Enriched rows: supported clean rows plus the two expected temperatures and the
    source tag, and any input columns named in ``keep``."""
    rows = supported(clean).withColumns({
        "__liquid": adjusted_reading("liquid_pressure", "refrigerant"),
        "__suction": adjusted_reading("suction_pressure", "refrigerant"),
    })
    rows = lookup_temperature(rows, "__liquid", index, "condenser_desired_temperature")
    rows = lookup_temperature(rows, "__suction", index, "evaporator_desired_temperature")
    return rows.withColumn("data_source", F.lit(spec.source_tag)).select(*spec.enriched_columns, *keep)


def publish(*enriched: DataFrame) -> DataFrame:
    """Stack enriched feeds by column name in the published column order."""
    parts = [df.select(*PUBLISHED_COLUMNS) for df in enriched]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def curve_index(spark: SparkSession, tables_dir: str) -> CurveIndex:
    return build_curve_index(read_curve(spark, tables_dir))


def enriched_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec, index: CurveIndex | None = None,
                  keep: tuple = ()) -> DataFrame:
    index = index or curve_index(spark, tables_dir)
    return enrich(current_rows(spark, tables_dir, spec, keep), spec, index, keep)


def published_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that get published, before any temperature is looked up, for questions
    that don't need one."""
    parts = [supported(current_rows(spark, tables_dir, spec)).withColumn("data_source", F.lit(spec.source_tag))
             .select(*[c for c in PUBLISHED_COLUMNS if not c.endswith("desired_temperature")]) for spec in (FEED_A, FEED_B)]
    return parts[0].unionByName(parts[1])


def published(spark: SparkSession, tables_dir: str, index: CurveIndex | None = None) -> DataFrame:
    index = index or curve_index(spark, tables_dir)
    return publish(enriched_feed(spark, tables_dir, FEED_A, index), enriched_feed(spark, tables_dir, FEED_B, index))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables.
# ---------------------------------------------------------------------------

def expected_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each current inspection: the temperatures its pressures imply."""
    return published(spark, tables_dir).select(
        "registration_number", "data_source", "condenser_desired_temperature", "evaporator_desired_temperature")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

ENRICHED_A_SQL = f"WITH {published_ctes()} SELECT * FROM enr_a"
ENRICHED_B_SQL = f"WITH {published_ctes()} SELECT * FROM enr_b"
PUBLISHED_SQL = f"WITH {published_ctes()} SELECT * FROM pub"
EXPECTED_TEMPERATURES_SQL = (f"WITH {published_ctes()} SELECT registration_number, data_source, "
                             f"condenser_desired_temperature, evaporator_desired_temperature FROM pub")
