"""Screening of companies and inspections for things worth a closer look.

Installer names are resolved across small misspellings, so that reports per company aren't split; an
installer's measured temperatures are searched for the day from which they lie differently; readings that nearly
repeat under another registration are found; and the network of installers and raters is reduced to the
companies that mostly work with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.feeds import FEEDS, READINGS
from frostline.functions.columns import DECIMAL_PATTERN, fold_company_name, key_stem, parse_decimal, utc_date
from frostline.operators.components import connected_components
from frostline.operators.cores import core_numbers
from frostline.operators.similar_names import similar_pairs
from frostline.plans.curation import flagged_both, read_normalised
from frostline.plans.enrichment import curve_index, enriched_feed
from frostline.plans.sql_fragments import STEM, feed_ctes, parse_sql, published_ctes
from frostline.session import work_dir

# Two readings nearly repeat each other within this distance.
NEAR = 0.5
CROWDED_CELL = 20_000


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_both(spark, tables_dir).where("is_current")


# ---------------------------------------------------------------------------
# Companies.
# ---------------------------------------------------------------------------

def resolved_names(spellings: DataFrame) -> DataFrame:
    """(installer, resolved_installer, n_rows) for ``spellings`` (installer, n_rows): each group of similar
    spellings gets its most frequent one."""
    def stored(rows: DataFrame, name: str) -> DataFrame:  # both are read in every round of the search for groups
        rows.write.parquet(f"{root}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")

    root = work_dir(spellings.sparkSession, "installer-names")
    folded = stored(spellings.withColumn("name", fold_company_name("installer")), "spellings")
    groups = connected_components(stored(similar_pairs(folded.select("name").distinct()), "pairs"))
    grouped = folded.join(groups, F.col("name") == F.col("node"), "left").withColumn("company", F.coalesce("component", "name"))
    best = grouped.groupBy("company").agg(F.min_by("installer", F.struct(-F.col("n_rows"), "installer")).alias("resolved_installer"))
    return grouped.join(best, "company").select("installer", "resolved_installer", "n_rows")


def installer_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per installer across its spellings and small misspellings."""
    names = reduce(DataFrame.unionByName, [read_normalised(spark, tables_dir, spec).select("installer") for spec in FEEDS.values()])
    return resolved_names(names.where("installer is not null").groupBy("installer").agg(F.count(F.lit(1)).alias("n_rows")))


def installer_rater_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each company sits in the network of installers and raters, by registrations in common."""
    links = _current(spark, tables_dir).where("installer is not null and rater is not null").groupBy(
        F.concat(F.lit("installer:"), "installer").alias("u"), F.concat(F.lit("rater:"), "rater").alias("v")).agg(
        F.count_distinct("registration_number").alias("weight"))
    role = F.substring_index("node", ":", 1)
    return core_numbers(links).select(
        role.alias("role"), F.substring("node", F.length(role) + 2, F.length("node")).alias("name"), "total_weight", "core")


def drift(rows: DataFrame) -> DataFrame:
    """Per installer of ``rows`` (installer, date, deviation), the day that best splits its deviations in two.
    An installer's rows are summed up per day first, so its history takes one row a day, however many
    inspections it files. Means are taken from the installer's least deviation, so that deviations which differ
    in their last digits only still have a spread."""
    days = rows.groupBy("installer", "date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("deviation").alias("mean"), F.var_pop("deviation").alias("spread"),
        F.min("deviation").alias("low"), F.max("deviation").alias("high"))
    whole = Window.partitionBy("installer")
    before = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # A day of equal deviations has exactly their value as its mean.
    mean = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("mean"))
    days = days.withColumn("least", F.min("low").over(whole)).withColumn("above", mean - F.col("least"))
    s = F.col("n") * F.col("above")
    n_all, s_all = F.sum("n").over(whole), F.sum(s).over(whole)
    between = F.greatest(F.lit(0.0), F.sum(s * F.col("above")).over(whole) - s_all * s_all / n_all)
    splits = days.select(
        "installer", "date", "least", F.sum("n").over(before).alias("n_before"), F.sum(s).over(before).alias("s_before"),
        n_all.alias("n_all"), s_all.alias("s_all"), (between + F.sum(F.col("n") * F.col("spread")).over(whole)).alias("total"),
        (F.col("least") < F.max("high").over(whole)).alias("varies")).where("n_before is not null and varies")
    splits = splits.withColumns({"n_after": F.expr("n_all - n_before"), "above_before": F.expr("s_before / n_before"),
                                 "above_after": F.expr("(s_all - s_before) / (n_all - n_before)")})
    splits = splits.withColumn("gain", F.expr("n_before * n_after / n_all * power(above_after - above_before, 2)"))
    best = splits.withColumn("best", F.max("gain").over(whole)).where("gain >= best - total / 1e9")
    return best.groupBy("installer").agg(F.min_by(F.struct("*"), "date").alias("r")).select(
        "installer", F.col("r.date").alias("change_date"), "r.n_before", "r.n_after", F.expr("r.least + r.above_before").alias("mean_before"),
        F.expr("r.least + r.above_after").alias("mean_after"), F.least(F.lit(1.0), F.expr("try_divide(r.gain, r.total)")).alias("explained"))


def installer_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when an installer's condenser temperatures lie differently from the expected ones."""
    index = curve_index(spark, tables_dir)
    rows = reduce(DataFrame.unionByName, [enriched_feed(spark, tables_dir, spec, index, ("received_at",)).select(
        "installer", utc_date("received_at").alias("date"),
        (parse_decimal("condenser_temp") - F.col("condenser_desired_temperature")).alias("deviation")) for spec in FEEDS.values()])
    return drift(rows.where("installer is not null and deviation is not null"))


# ---------------------------------------------------------------------------
# Copied readings.
# ---------------------------------------------------------------------------

def _exact(column: str) -> Column:
    text = F.trim(column)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,10)"))


def _cell(reading: str, value: Column) -> Column:
    """Cells are 2 wide by pressure, which varies most, and 1 wide by temperature."""
    return F.shiftright(F.floor(value).cast("long"), 1 if reading.endswith("pressure") else 0)


def surrounding_cells(points: DataFrame) -> DataFrame:
    """Each different set of readings with every ``cell`` that lies within ``NEAR`` of it: 9 on average."""
    looking, near = points.select(*READINGS).distinct(), F.lit(NEAR).cast("decimal(2,1)")
    for c in READINGS:
        looking = looking.withColumn(f"cell_{c}", F.explode(F.sequence(_cell(c, F.col(c) - near), _cell(c, F.col(c) + near))))
    return looking.select(*READINGS, F.array(*[f"cell_{c}" for c in READINGS]).alias("cell"))


def near_registrations(points: DataFrame, crowded_cell: int = CROWDED_CELL) -> DataFrame:
    """For ``points`` (four readings and a stem), how many different stems have readings within ``NEAR`` of
    each set of readings, its own included.

    Readings fall into cells of four dimensions. A set of readings looks into every cell that its
    surroundings touch. The stems of a crowded cell are dealt to several tasks, and those
    who look into it visit each of them."""
    held = points.distinct().withColumn("cell", F.array(*[_cell(c, F.col(c)) for c in READINGS]))
    crowded = held.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded_cell).select(
        F.col("cell").alias("crowded"), F.ceil(F.col("n") / crowded_cell).cast("int").alias("shares"))
    crowded = F.broadcast(crowded)  # one row per crowded_cell points at most
    share = F.coalesce(F.pmod(F.xxhash64("stem"), F.col("shares")), F.lit(0)).cast("int")
    held = held.join(crowded, F.col("cell") == F.col("crowded"), "left").select(
        "cell", share.alias("share"), F.col("stem").alias("near_stem"), *[F.col(c).alias(f"near_{c}") for c in READINGS])

    looking = surrounding_cells(points).join(crowded, F.col("cell") == F.col("crowded"), "left")
    looking = looking.select(*READINGS, "cell", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share"))
    near = reduce(lambda a, b: a & b, [F.abs(F.col(c) - F.col(f"near_{c}")) <= F.lit(NEAR).cast("decimal(2,1)") for c in READINGS])
    return looking.join(held, ["cell", "share"]).where(near).select(*READINGS, "near_stem").distinct().groupBy(*READINGS).agg(
        F.count(F.lit(1)).alias("stems"))


def copied_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspections whose four readings nearly repeat those of another registration."""
    rows = _current(spark, tables_dir).select(
        "feed", "delivery_file", "line_no", "registration_number", key_stem("registration_number").alias("stem"),
        *[_exact(c).alias(c) for c in READINGS]).dropna(subset=list(READINGS))
    counts = near_registrations(rows.select("stem", *READINGS)).where("stems > 1")
    return rows.join(counts, list(READINGS)).select(
        "feed", "delivery_file", "line_no", "registration_number", (F.col("stems") - 1).alias("n_registrations"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_DECIMALS = ", ".join(f"CASE WHEN {parse_sql(c)} IS NOT NULL THEN CAST(trim({c}) AS DECIMAL(30, 10)) END AS r{i}" for i, c in enumerate(READINGS))

COPIED_READINGS_SQL = f"""
    WITH {feed_ctes()},
    r AS (SELECT feed, delivery_file, line_no, registration_number, {STEM} AS stem, {_DECIMALS} FROM (
        SELECT 'A' AS feed, delivery_file, line_no, registration_number, {', '.join(READINGS)} FROM cur_a UNION ALL
        SELECT 'B' AS feed, delivery_file, line_no, registration_number, {', '.join(READINGS)} FROM cur_b)),
    k AS (SELECT * FROM r WHERE r0 IS NOT NULL AND r1 IS NOT NULL AND r2 IS NOT NULL AND r3 IS NOT NULL),
    d AS (SELECT DISTINCT stem, r0, r1, r2, r3 FROM k),
    m AS (SELECT a.stem, a.r0, a.r1, a.r2, a.r3, count(DISTINCT b.stem) AS n_registrations FROM d a JOIN d b
          ON a.stem <> b.stem AND abs(a.r0 - b.r0) <= 0.5 AND abs(a.r1 - b.r1) <= 0.5 AND abs(a.r2 - b.r2) <= 0.5 AND abs(a.r3 - b.r3) <= 0.5
          GROUP BY ALL)
    SELECT feed, delivery_file, line_no, registration_number, n_registrations FROM k JOIN m USING (stem, r0, r1, r2, r3)"""

INSTALLER_DRIFT_SQL = f"""
    WITH {published_ctes()},
    files AS (SELECT DISTINCT delivery_file, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS d FROM (
        SELECT delivery_file, received_at FROM norm_a UNION ALL SELECT delivery_file, received_at FROM norm_b)),
    r AS (SELECT installer, d, {parse_sql('condenser_temp')} - condenser_desired_temperature AS x FROM (
        SELECT delivery_file, installer, condenser_temp, condenser_desired_temperature FROM enr_a UNION ALL
        SELECT delivery_file, installer, condenser_temp, condenser_desired_temperature FROM enr_b) JOIN files USING (delivery_file)
        WHERE installer IS NOT NULL),
    k AS (SELECT * FROM r WHERE x IS NOT NULL),
    t AS (SELECT installer, var_pop(x) * count(*) AS total FROM k GROUP BY 1 HAVING min(x) < max(x)),
    s AS (SELECT a.installer, a.d, count(*) FILTER (WHERE b.d < a.d) AS n_before, count(*) FILTER (WHERE b.d >= a.d) AS n_after,
                 avg(b.x) FILTER (WHERE b.d < a.d) AS mean_before, avg(b.x) FILTER (WHERE b.d >= a.d) AS mean_after
          FROM (SELECT DISTINCT installer, d FROM k) a JOIN k b ON a.installer = b.installer GROUP BY ALL),
    g AS (SELECT *, n_before * n_after / (n_before + n_after) * (mean_after - mean_before) ^ 2 AS gain FROM s JOIN t USING (installer) WHERE n_before > 0),
    b AS (SELECT *, max(gain) OVER (PARTITION BY installer) AS best FROM g)
    SELECT installer, d AS change_date, n_before, n_after, mean_before, mean_after, gain / total AS explained FROM b
    WHERE gain >= best - total / 1e9 QUALIFY row_number() OVER (PARTITION BY installer ORDER BY d) = 1"""
