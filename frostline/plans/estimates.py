"""Estimates and fits over the feeds.

Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++ and
the Greenwald-Khanna quantile summary), which combine map-side and never hold a
group's rows. Where an exact answer costs no more than a sketch (heavy hitters
and the cross-feed overlap are plain map-side-combined counts), the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B
from frostline.functions.columns import key_stem, parse_decimal
from frostline.plans.curation import current_rows, read_normalised
from frostline.plans.enrichment import published_inputs, supported
from frostline.plans.sql_fragments import STEM, feed_ctes, parse_sql, published_ctes

# Relative standard deviation asked of HyperLogLog++ (about 1%: well inside a 5% allowance).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def _stems_both(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    parts = [read_normalised(spark, tables_dir, s).where(F.col("registration_number").isNotNull())
             .select(F.lit(s.name).alias("feed"), key_stem("registration_number").alias("stem"), *columns)
             for s in (FEED_A, FEED_B)]
    return parts[0].unionByName(parts[1])


def approx_distinct_stems_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct registration families per agency across both feeds (HyperLogLog++)."""
    return _stems_both(spark, tables_dir, "agency").groupBy("agency").agg(
        F.approx_count_distinct("stem", DISTINCT_RSD).alias("est_stems"))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of liquid-line pressure per feed
    and supported refrigerant over enrichable rows (the exact count alongside)."""
    parts = [supported(current_rows(spark, tables_dir, s))
             .select(F.lit(s.name).alias("feed"), "refrigerant", parse_decimal("liquid_pressure").alias("x"))
             for s in (FEED_A, FEED_B)]
    values = parts[0].unionByName(parts[1]).where(F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("feed", "refrigerant").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "feed", "refrigerant", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def heavy_hitter_installers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installers with at least one percent of all submitted rows (non-null installer),
    with their row counts. Counted exactly: a map-side-combined count per installer is
    as cheap as a sketch, and the total is a scalar subquery."""
    names = [read_normalised(spark, tables_dir, s).select("installer") for s in (FEED_A, FEED_B)]
    names = names[0].unionByName(names[1]).where(F.col("installer").isNotNull())
    counts = names.groupBy("installer").agg(F.count(F.lit(1)).alias("est_rows"))
    total = names.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(HEAVY_HITTER_SHARE))


def approx_cross_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration families filed with both providers, and distinct families per feed.

    One aggregation over the stems of both feeds records in which feeds each stem
    occurs; counting those flags gives all three numbers exactly.
    """
    stems = _stems_both(spark, tables_dir).groupBy("stem").agg(
        F.max((F.col("feed") == "A").cast("int")).alias("in_a"),
        F.max((F.col("feed") == "B").cast("int")).alias("in_b"))
    return stems.agg(
        F.count(F.when((F.col("in_a") == 1) & (F.col("in_b") == 1), F.lit(1))).cast("long").alias("est_shared"),
        F.sum("in_a").cast("long").alias("est_a"), F.sum("in_b").cast("long").alias("est_b"))


def measured_temperature_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and refrigerant: ordinary least-squares line of measured condenser
    temperature on liquid pressure over published inspections, with r squared.

    Built from Spark's streaming-merge moments (population covariance and variances),
    which are numerically stable and combine map-side.
    """
    rows = published_inputs(spark, tables_dir).select(
        "data_source", "refrigerant", parse_decimal("liquid_pressure").alias("x"),
        parse_decimal("condenser_temp").alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = rows.groupBy("data_source", "refrigerant").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("sxy"), F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    fitted = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(fitted, F.col("sxy") / F.col("sxx"))
    r2 = F.when(fitted & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return stats.select("data_source", "refrigerant", "n", slope.alias("slope"),
                        (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

HEAVY_HITTER_INSTALLERS_SQL = (
    f"WITH {feed_ctes()}, names AS (SELECT installer FROM norm_a WHERE installer IS NOT NULL UNION ALL "
    f"SELECT installer FROM norm_b WHERE installer IS NOT NULL) "
    f"SELECT installer, count(*) AS est_rows FROM names GROUP BY 1 "
    f"HAVING count(*) >= 0.01 * (SELECT count(*) FROM names)")

APPROX_CROSS_FEED_OVERLAP_SQL = (
    f"WITH {feed_ctes()}, a AS (SELECT DISTINCT {STEM} AS stem FROM norm_a WHERE registration_number IS NOT NULL), "
    f"b AS (SELECT DISTINCT {STEM} AS stem FROM norm_b WHERE registration_number IS NOT NULL) "
    f"SELECT (SELECT count(*) FROM a JOIN b USING (stem)) AS est_shared, (SELECT count(*) FROM a) AS est_a, "
    f"(SELECT count(*) FROM b) AS est_b")

MEASURED_TEMPERATURE_FIT_SQL = (
    f"WITH {published_ctes()}, xy AS (SELECT data_source, refrigerant, {parse_sql('liquid_pressure')} AS x, "
    f"{parse_sql('condenser_temp')} AS y FROM pub), s AS (SELECT data_source, refrigerant, count(*) AS n, "
    f"regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, var_pop(x) AS vx, "
    f"var_pop(y) AS vy FROM xy WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2) "
    f"SELECT data_source, refrigerant, n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope, "
    f"CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept, "
    f"CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r2 END AS r2 FROM s")

# Exact counterparts of the estimates, for checking them within their allowances.
EXACT_DISTINCT_STEMS_BY_AGENCY_SQL = (
    f"WITH {feed_ctes()}, s AS (SELECT agency, {STEM} AS stem FROM norm_a WHERE registration_number IS NOT NULL "
    f"UNION ALL SELECT agency, {STEM} FROM norm_b WHERE registration_number IS NOT NULL) "
    f"SELECT agency, count(DISTINCT stem) AS est_stems FROM s GROUP BY 1")

READING_VALUES_SQL = (
    f"WITH {published_ctes()} SELECT 'A' AS feed, refrigerant, {parse_sql('liquid_pressure')} AS x FROM enr_a "
    f"UNION ALL SELECT 'B', refrigerant, {parse_sql('liquid_pressure')} FROM enr_b")
