"""Reports over the curated and published data: data quality, reconciliation,
mixes and rollups, measured-versus-expected deviations, revision timing.

Every report is a single Spark plan over the landed tables. Counting reports
aggregate with map-side combining, so a hot key (an agency, an installer, the
tract stem) costs no more than any other; the only windows run over already
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.feeds import FEED_A, FEED_B, READINGS, SUPPORTED_REFRIGERANTS, FeedSpec
from frostline.functions.columns import (fold_company_name, fold_refrigerant, key_revision, key_stem, padded,
                                         parse_decimal, utc_date)
from frostline.operators.skew import join_group_values
from frostline.plans.curation import TAGGED_COLUMNS, current_rows, flagged_both, read_normalised
from frostline.plans.enrichment import curve_index, enrich, enriched_feed, publish, published, published_inputs, supported
from frostline.plans.sql_fragments import REVISION, STEM, feed_ctes, parse_sql, published_ctes
from frostline.session import work_dir
from frostline.sources.tables import read_feed

SUPPORTED = list(SUPPORTED_REFRIGERANTS)


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1))).cast("long")


def _normalised_both(spark: SparkSession, tables_dir: str, columns: tuple) -> DataFrame:
    parts = [read_normalised(spark, tables_dir, s).select(F.lit(s.name).alias("feed"), *columns)
             for s in (FEED_A, FEED_B)]
    return parts[0].unionByName(parts[1])


def _current_both(spark: SparkSession, tables_dir: str, keep: tuple = ()) -> DataFrame:
    return flagged_both(spark, tables_dir, keep).where("is_current").drop("is_current")


def _raw_columns(spec: FeedSpec) -> tuple:
    return spec.raw_columns + spec.extra_columns


# ---------------------------------------------------------------------------
# Data quality of the delivered rows.
# ---------------------------------------------------------------------------

def unparseable_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading cells present after marker blanking that are not numbers, so their
    expected temperature will be missing ('NULL', words, 'NaN', '--')."""
    rows = _normalised_both(spark, tables_dir, ("delivery_file", "line_no") + READINGS)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in READINGS])
    return (rows.select("feed", "delivery_file", "line_no", F.inline(cells))
            .where(F.col("text").isNotNull() & parse_decimal("text").isNull()))


def marker_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and column: how often each missing-value marker, the empty text and
    padded values occur in the raw rows. One aggregation pass per feed."""
    parts = []
    for spec in (FEED_A, FEED_B):
        columns = _raw_columns(spec)
        raw = read_feed(spark, tables_dir, spec)
        metrics = []
        for c in columns:
            v = F.col(c)
            metrics += [_count_if(v.isNull()).alias(f"{c}__missing"), _count_if(v == "").alias(f"{c}__empty"),
                        _count_if(v == "NULL").alias(f"{c}__null_text"),
                        _count_if(v == "Not Available").alias(f"{c}__not_available"),
                        _count_if((v != "") & padded(v)).alias(f"{c}__padded")]
        wide = raw.agg(F.count(F.lit(1)).alias("n_rows"), *metrics)
        per_column = F.array(*[F.struct(F.lit(c).alias("column"), F.col("n_rows"),
                                        *[F.col(f"{c}__{m}").alias(f"n_{m}") for m in
                                          ("missing", "empty", "null_text", "not_available", "padded")])
                               for c in columns])
        parts.append(wide.select(F.lit(spec.name).alias("feed"), F.inline(per_column)))
    return parts[0].unionByName(parts[1])


def key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose registration number is missing, a marker, padded with white
    space, or does not end in an upper-case letter."""
    parts = [read_feed(spark, tables_dir, s).select(F.lit(s.name).alias("feed"), "delivery_file", "line_no",
                                                    "registration_number") for s in (FEED_A, FEED_B)]
    k = F.col("registration_number")
    problem = (F.when(k.isNull() | (k == ""), "missing")
               .when(k.isin("NULL", "Not Available"), "marker")
               .when(padded(k), "white_space")
               .when(~key_revision(k).rlike("^[A-Z]\\z"), "revision"))
    return (parts[0].unionByName(parts[1]).withColumn("problem", problem)
            .where(F.col("problem").isNotNull()))


def zip_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip codes surviving marker blanking that are not exactly five digits, with row counts."""
    rows = _normalised_both(spark, tables_dir, ("zip_code",))
    return (rows.where(F.col("zip_code").isNotNull() & ~F.col("zip_code").rlike("^[0-9]{5}\\z"))
            .groupBy("feed", "zip_code").agg(F.count(F.lit(1)).alias("n_rows")))


def refrigerant_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refrigerant texts that mean a supported refrigerant but are spelled so that
    enrichment skips them ('r410a', 'R-410A', ' R22'), with row counts."""
    parts = [read_feed(spark, tables_dir, s).select(F.lit(s.name).alias("feed"), "refrigerant")
             for s in (FEED_A, FEED_B)]
    rows = parts[0].unionByName(parts[1])
    folded = fold_refrigerant("refrigerant")
    return (rows.where(~F.col("refrigerant").isin(*SUPPORTED) & folded.isin(*SUPPORTED))
            .groupBy("feed", "refrigerant").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("feed", "refrigerant", fold_refrigerant("refrigerant").alias("canonical"), "n_rows"))


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installer names written several ways that differ only in case or white space."""
    rows = _normalised_both(spark, tables_dir, ("installer",)).where(F.col("installer").isNotNull())
    spellings = rows.groupBy("installer").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy(fold_company_name("installer").alias("folded_name"))
            .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
            .where(F.col("n_spellings") >= 2))


def family_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations whose current rows hold different values: the clean table keeps
    several versions of one winning key."""
    value_columns = TAGGED_COLUMNS[3:]
    versions = (_current_both(spark, tables_dir).groupBy("feed", *value_columns)
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("feed", "registration_number")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2))


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose lines landed more than once (same file and line) or whose records
    were exported twice (same content on different lines)."""
    parts = []
    for spec in (FEED_A, FEED_B):
        raw = read_feed(spark, tables_dir, spec)
        content = [c for c in raw.columns if c != "line_no"]
        lines = (raw.groupBy("delivery_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("delivery_file").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_lines")))
        contents = raw.select(*content).distinct().groupBy("delivery_file").agg(F.count(F.lit(1)).alias("n_contents"))
        parts.append(lines.join(contents, "delivery_file").select(
            F.lit(spec.name).alias("feed"), "delivery_file", "n_rows", "n_lines",
            (F.col("n_rows") - F.col("n_lines")).alias("n_landed_again"),
            (F.col("n_lines") - F.col("n_contents")).alias("n_reexported")))
    out = parts[0].unionByName(parts[1])
    return out.where((F.col("n_landed_again") > 0) | (F.col("n_reexported") > 0))


# ---------------------------------------------------------------------------
# Reconciliation of the run.
# ---------------------------------------------------------------------------

def _split_counts() -> list[Column]:
    current = F.col("is_current")
    supported = F.col("refrigerant").isin(*SUPPORTED)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(current).alias("n_current"),
        _count_if(~current).alias("n_superseded"),
        _count_if(~current & F.col("registration_number").isNull()).alias("n_missing_key"),
        _count_if(current & ~F.coalesce(supported, F.lit(False))).alias("n_unsupported"),
        _count_if(current & supported).alias("n_published"),
    ]


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: how its rows split into current, superseded, missing-key
    and published rows."""
    return (flagged_both(spark, tables_dir).groupBy("feed", "delivery_file").agg(*_split_counts())
            .select("feed", "delivery_file", "n_rows", "n_current", "n_superseded", "n_missing_key",
                    "n_published"))


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: row counts through the whole run, from input to published."""
    return (flagged_both(spark, tables_dir).groupBy("feed").agg(*_split_counts())
            .select("feed", F.col("n_rows").alias("n_input"), "n_current", "n_superseded", "n_missing_key",
                    "n_unsupported", "n_published"))


def rater_superseded_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater company: rows submitted, rows superseded or rejected, and their share."""
    return (flagged_both(spark, tables_dir).groupBy("rater")
            .agg(F.count(F.lit(1)).alias("n_rows"), _count_if(~F.col("is_current")).alias("n_superseded"))
            .withColumn("superseded_share", F.col("n_superseded") / F.col("n_rows")))


# ---------------------------------------------------------------------------
# Mixes and rollups of current inspections.
# ---------------------------------------------------------------------------

def unsupported_refrigerant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows left out of the published table by their refrigerant, counted per feed and text."""
    current = _current_both(spark, tables_dir)
    return (current.where(~F.coalesce(F.col("refrigerant").isin(*SUPPORTED), F.lit(False)))
            .groupBy("feed", "refrigerant").agg(F.count(F.lit(1)).alias("n_rows")))


def refrigerant_mix_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency: current inspections split into R410A, R22, other and missing refrigerant."""
    r = F.col("refrigerant")
    return _current_both(spark, tables_dir).groupBy("agency").agg(
        _count_if(r == "R410A").alias("n_r410a"), _count_if(r == "R22").alias("n_r22"),
        _count_if(r.isNotNull() & ~r.isin(*SUPPORTED)).alias("n_other"), _count_if(r.isNull()).alias("n_missing"))


def agency_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current inspections per (agency, city), with agency subtotals and a grand total;
    ``level`` tells a subtotal from a null value."""
    rolled = _current_both(spark, tables_dir).rollup("agency", "city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "agency", "city", "n_rows")


def top_installers_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency, the five installers with the most current inspections, ties at the cut included."""
    counts = (_current_both(spark, tables_dir)
              .where(F.col("agency").isNotNull() & F.col("installer").isNotNull())
              .groupBy("agency", "installer").agg(F.count(F.lit(1)).alias("n_rows")))
    rank = F.rank().over(Window.partitionBy("agency").orderBy(F.col("n_rows").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= 5)


def repeated_key_pressure_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichable rows sharing registration number and liquid-pressure text, which a
    join on those two would multiply."""
    rows = (_current_both(spark, tables_dir).where(F.col("refrigerant").isin(*SUPPORTED)))
    per_suction = rows.groupBy("feed", "registration_number", "liquid_pressure", "suction_pressure").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_suction.groupBy("feed", "registration_number", "liquid_pressure")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_suction"))
            .where(F.col("n_rows") >= 2))


# ---------------------------------------------------------------------------
# Published inspections: measured versus expected temperatures.
# ---------------------------------------------------------------------------

def _deviations(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "condenser_deviation": parse_decimal("condenser_temp") - F.col("condenser_desired_temperature"),
        "evaporator_deviation": parse_decimal("evaporator_temp") - F.col("evaporator_desired_temperature"),
    })


def temperature_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each published inspection: measured minus expected condenser and evaporator temperature."""
    return _deviations(published(spark, tables_dir)).select(
        "registration_number", "data_source", "condenser_deviation", "evaporator_deviation")


def installer_deviation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per installer: published inspections and the mean and mean absolute condenser deviation."""
    dev = F.col("condenser_deviation")
    return _deviations(published(spark, tables_dir)).groupBy("installer").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(dev).alias("n_measured"),
        F.avg(dev).alias("mean_deviation"), F.avg(F.abs(dev)).alias("mean_abs_deviation"))


def cross_feed_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers published from both providers, with rows from each."""
    source = F.col("data_source")
    return (published_inputs(spark, tables_dir).groupBy("registration_number")
            .agg(_count_if(source == FEED_A.source_tag).alias("rows_a"),
                 _count_if(source == FEED_B.source_tag).alias("rows_b"))
            .where((F.col("rows_a") > 0) & (F.col("rows_b") > 0)))


def climate_zone_number(c) -> Column:
    """Climate zone 1 to 16 from plain digits ('7', '07') or 'CZ' and two digits; else null."""
    text = F.col(c) if isinstance(c, str) else c
    digits = (F.when(text.rlike("^[0-9]{1,9}\\z"), text)
              .when(text.rlike("^CZ[0-9]{2}\\z"), F.substring(text, 3, 2)))
    zone = digits.cast("int")
    return F.when((zone >= 1) & (zone <= 16), zone)


def climate_zone_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider B's published inspections: mean measured-minus-expected deviation per climate zone."""
    rows = enriched_feed(spark, tables_dir, FEED_B, curve_index(spark, tables_dir), keep=("climate_zone",))
    dev_c, dev_e = F.col("condenser_deviation"), F.col("evaporator_deviation")
    return (_deviations(rows).groupBy(climate_zone_number("climate_zone").alias("zone"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(dev_c).alias("n_measured"),
                 F.avg(dev_c).alias("mean_condenser_deviation"), F.avg(dev_e).alias("mean_evaporator_deviation")))


def inspection_date(c) -> Column:
    """An inspection date written 'YYYY-MM-DD' or 'MM/DD/YYYY' that is a real calendar date; else null."""
    text = F.col(c) if isinstance(c, str) else c
    return (F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z"), F.try_to_date(text, "MM/dd/yyyy")))


def inspection_to_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider B's current rows: days from inspection date to landing, per agency."""
    rows = current_rows(spark, tables_dir, FEED_B, keep=("received_at", "inspection_date"))
    lag = F.datediff(utc_date("received_at"), inspection_date("inspection_date"))
    return (rows.withColumn("lag", lag).groupBy("agency").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("lag").alias("n_dated"),
        F.min("lag").cast("int").alias("min_lag"), F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("mean_lag")))


# ---------------------------------------------------------------------------
# Revision timing.
# ---------------------------------------------------------------------------

def _revision_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (feed, stem, revision): the first landing of that revision."""
    keys = _normalised_both(spark, tables_dir, ("registration_number", "received_at")).where(
        F.col("registration_number").isNotNull())
    return (keys.select("feed", key_stem("registration_number").alias("stem"),
                        key_revision("registration_number").alias("revision"), "received_at")
            .groupBy("feed", "stem", "revision").agg(F.min("received_at").alias("first_at")))


def revision_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For revised registrations: days from the family's first landing to the first
    landing of its winning revision (negative when the winner came first)."""
    fam = _revision_landings(spark, tables_dir).groupBy("feed", "stem").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.max("revision").alias("current_revision"),
        F.min("first_at").alias("first_received_at"), F.max_by("first_at", "revision").alias("winner_received_at"))
    seconds = F.unix_micros("winner_received_at") - F.unix_micros("first_received_at")
    return (fam.where(F.col("n_revisions") >= 2)
            .select("feed", "stem", "current_revision", "first_received_at", "winner_received_at",
                    (seconds / F.lit(86_400_000_000.0)).alias("latency_days")))


def monthly_new_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC calendar month: registration families landing for the first time."""
    first = _revision_landings(spark, tables_dir).groupBy("feed", "stem").agg(F.min("first_at").alias("first_at"))
    return (first.groupBy("feed", F.trunc(utc_date("first_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_new")))


# ---------------------------------------------------------------------------
# Random audit sample.
# ---------------------------------------------------------------------------

AUDIT_FRACTION = 0.01
AUDIT_SEED = 20250101
# Rows are spread over this many random buckets; only the bucket where an agency's
# sample ends is ranked row by row, so no ranking group exceeds about n / buckets rows.
AUDIT_BUCKETS = 1 << 16


def audit_sample(spark: SparkSession, tables_dir: str, seed: int = AUDIT_SEED) -> DataFrame:
    """One percent of each agency's published rows (rounded up), chosen uniformly at random.

    Each row's place in a random order is (bucket, key), both hashes of the seed and
    the row's delivered identity (feed, file, line and copy number), so the same seed
    gives the same sample on any cluster and after task retries. Rows are counted per
    (agency, bucket); a running sum over each agency's buckets finds the bucket where
    the sample of ceil(n / 100) rows ends. Rows in earlier buckets are all taken, and
    only the boundary bucket is ranked.
    """
    parts = []
    for spec in (FEED_A, FEED_B):
        rows = supported(current_rows(spark, tables_dir, spec)).withColumn("feed", F.lit(spec.name))
        copy = F.row_number().over(Window.partitionBy("delivery_file", "line_no").orderBy(F.lit(1)))
        identity = [F.lit(spec.name), F.col("delivery_file"), F.col("line_no"), F.col("__copy")]
        parts.append(rows.withColumn("__copy", copy).withColumns({
            "__bucket": F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(AUDIT_BUCKETS)),
            "__key": F.xxhash64(F.lit(seed + 1), *identity)}))
    keyed = parts[0].unionByName(parts[1])

    counts = keyed.groupBy("agency", "__bucket").agg(F.count(F.lit(1)).alias("__in_bucket"))
    running = Window.partitionBy("agency").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({
        "__through": F.sum("__in_bucket").over(running),
        "__wanted": F.ceil(F.sum("__in_bucket").over(Window.partitionBy("agency")) * F.lit(AUDIT_FRACTION)),
    })
    boundary = (counts.where(F.col("__through") >= F.col("__wanted")).groupBy("agency").agg(
        F.min("__bucket").alias("__last_bucket"),
        F.min_by(F.col("__wanted") - (F.col("__through") - F.col("__in_bucket")), "__bucket").alias("__take"),
        F.max("__through").alias("__rows")))
    # An agency may hold a large share of all rows: attach its boundary with the salted group join.
    placed = join_group_values(keyed, boundary, ["agency"], ["__last_bucket", "__take"], "__rows")
    inside = placed.where(F.col("__bucket") < F.col("__last_bucket"))
    edge = placed.where(F.col("__bucket") == F.col("__last_bucket"))
    order = Window.partitionBy("agency", "__bucket").orderBy("__key", "delivery_file", "line_no", "__copy")
    edge = edge.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= F.col("__take"))
    # Only the chosen rows get their temperatures looked up.
    path = work_dir(spark, "audit-sample")
    inside.unionByName(edge.drop("__rank")).write.parquet(path)
    chosen, index = spark.read.parquet(path), curve_index(spark, tables_dir)
    return publish(*[enrich(chosen.where(F.col("feed") == spec.name), spec, index) for spec in (FEED_A, FEED_B)])


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

def _union_feeds(template: str) -> str:
    """``template`` formatted for feed A and B ({feed}, {norm}, {cur}, {raw}) and stacked."""
    return " UNION ALL ".join(template.format(feed=s.name, norm=f"norm_{s.name.lower()}", cur=f"cur_{s.name.lower()}",
                                              raw=f"inspection_feed_{s.name.lower()}") for s in (FEED_A, FEED_B))


UNPARSEABLE_READINGS_SQL = f"WITH {feed_ctes()} " + " UNION ALL ".join(
    f"SELECT '{s.name}' AS feed, delivery_file, line_no, '{c}' AS \"column\", {c} AS text "
    f"FROM norm_{s.name.lower()} WHERE {c} IS NOT NULL AND {parse_sql(c)} IS NULL"
    for s in (FEED_A, FEED_B) for c in READINGS)

MARKER_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS feed, '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS n_missing, count(*) FILTER (WHERE {c} = '') AS n_empty, count(*) FILTER (WHERE {c} = 'NULL') AS n_null_text, "
    f"count(*) FILTER (WHERE {c} = 'Not Available') AS n_not_available, "
    f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s|\\s$')) AS n_padded "
    f"FROM inspection_feed_{s.name.lower()}"
    for s in (FEED_A, FEED_B) for c in _raw_columns(s))

KEY_ANOMALIES_SQL = (
    "SELECT * FROM (SELECT feed, delivery_file, line_no, registration_number, CASE "
    "WHEN registration_number IS NULL OR registration_number = '' THEN 'missing' "
    "WHEN registration_number IN ('NULL', 'Not Available') THEN 'marker' "
    "WHEN regexp_matches(registration_number, '^\\s|\\s$') THEN 'white_space' "
    "WHEN NOT regexp_full_match(right(registration_number, 1), '[A-Z]') THEN 'revision' END AS problem FROM ("
    + _union_feeds("SELECT '{feed}' AS feed, delivery_file, line_no, registration_number FROM {raw}")
    + ")) WHERE problem IS NOT NULL")

ZIP_CODE_ANOMALIES_SQL = (
    f"WITH {feed_ctes()} SELECT feed, zip_code, count(*) AS n_rows FROM ("
    + _union_feeds("SELECT '{feed}' AS feed, zip_code FROM {norm}")
    + ") WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]{5}') GROUP BY 1, 2")

REFRIGERANT_SPELLING_VARIANTS_SQL = (
    "SELECT feed, refrigerant, upper(regexp_replace(refrigerant, '[ -]', '', 'g')) AS canonical, count(*) AS n_rows "
    "FROM (" + _union_feeds("SELECT '{feed}' AS feed, refrigerant FROM {raw}") + ") "
    "WHERE refrigerant NOT IN ('R410A', 'R22') "
    "AND upper(regexp_replace(refrigerant, '[ -]', '', 'g')) IN ('R410A', 'R22') GROUP BY 1, 2")

COMPANY_NAME_VARIANTS_SQL = (
    f"WITH {feed_ctes()}, names AS (" + _union_feeds("SELECT installer FROM {norm}") + "), "
    "folded AS (SELECT installer, regexp_replace(regexp_replace(lower(installer), '^\\s+|\\s+$', '', 'g'), "
    "'\\s+', ' ', 'g') AS folded_name FROM names WHERE installer IS NOT NULL) "
    "SELECT folded_name, count(DISTINCT installer) AS n_spellings, count(*) AS n_rows FROM folded "
    "GROUP BY 1 HAVING count(DISTINCT installer) >= 2")

_VALUE_COLUMNS = ", ".join(TAGGED_COLUMNS[3:])

FAMILY_CONFLICTS_SQL = (
    f"WITH {feed_ctes()}, cur AS (" + _union_feeds("SELECT '{feed}' AS feed, " + _VALUE_COLUMNS + " FROM {cur}")
    + f"), versions AS (SELECT feed, {_VALUE_COLUMNS}, count(*) AS c FROM cur GROUP BY ALL) "
    "SELECT feed, registration_number, sum(c) AS n_rows, count(*) AS n_versions FROM versions "
    "GROUP BY 1, 2 HAVING count(*) >= 2")

REPEATED_LANDINGS_SQL = (
    "SELECT * FROM (" + _union_feeds(
        "SELECT '{feed}' AS feed, delivery_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, "
        "count(*) - count(DISTINCT line_no) AS n_landed_again, "
        "count(DISTINCT line_no) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM {raw} r "
        "WHERE r.delivery_file = t.delivery_file)) AS n_reexported FROM {raw} t GROUP BY delivery_file")
    + ") WHERE n_landed_again > 0 OR n_reexported > 0")

_FLAGGED_SQL = (
    f"{feed_ctes()}, flagged AS ("
    + _union_feeds("SELECT '{feed}' AS feed, n.delivery_file, n.registration_number, n.refrigerant, n.rater, "
                   "n.registration_number IS NOT NULL AND right(n.registration_number, 1) = (SELECT max(right("
                   "m.registration_number, 1)) FROM {norm} m WHERE m.registration_number IS NOT NULL AND "
                   "substr(m.registration_number, 1, length(m.registration_number) - 1) = "
                   "substr(n.registration_number, 1, length(n.registration_number) - 1)) AS cur FROM {norm} n")
    + ")")

_SPLIT_COUNTS_SQL = (
    "count(*) AS n_rows, count(*) FILTER (WHERE cur) AS n_current, count(*) FILTER (WHERE NOT cur) AS n_superseded, "
    "count(*) FILTER (WHERE NOT cur AND registration_number IS NULL) AS n_missing_key, "
    "count(*) FILTER (WHERE cur AND (refrigerant IS NULL OR refrigerant NOT IN ('R410A', 'R22'))) AS n_unsupported, "
    "count(*) FILTER (WHERE cur AND refrigerant IN ('R410A', 'R22')) AS n_published")

DELIVERY_RECONCILIATION_SQL = (
    f"WITH {_FLAGGED_SQL} SELECT feed, delivery_file, n_rows, n_current, n_superseded, n_missing_key, n_published "
    f"FROM (SELECT feed, delivery_file, {_SPLIT_COUNTS_SQL} FROM flagged GROUP BY 1, 2)")

RUN_RECONCILIATION_SQL = (
    f"WITH {_FLAGGED_SQL} SELECT feed, n_rows AS n_input, n_current, n_superseded, n_missing_key, n_unsupported, "
    f"n_published FROM (SELECT feed, {_SPLIT_COUNTS_SQL} FROM flagged GROUP BY 1)")

RATER_SUPERSEDED_RATE_SQL = (
    f"WITH {_FLAGGED_SQL} SELECT rater, count(*) AS n_rows, count(*) FILTER (WHERE NOT cur) AS n_superseded, "
    f"CAST(count(*) FILTER (WHERE NOT cur) AS DOUBLE) / count(*) AS superseded_share FROM flagged GROUP BY 1")

_CURRENT_SQL = f"{feed_ctes()}, cur AS (" + _union_feeds(
    "SELECT '{feed}' AS feed, " + ", ".join(TAGGED_COLUMNS[1:]) + " FROM {cur}") + ")"

UNSUPPORTED_REFRIGERANT_ROWS_SQL = (
    f"WITH {_CURRENT_SQL} SELECT feed, refrigerant, count(*) AS n_rows FROM cur "
    f"WHERE refrigerant IS NULL OR refrigerant NOT IN ('R410A', 'R22') GROUP BY 1, 2")

REFRIGERANT_MIX_BY_AGENCY_SQL = (
    f"WITH {_CURRENT_SQL} SELECT agency, count(*) FILTER (WHERE refrigerant = 'R410A') AS n_r410a, "
    f"count(*) FILTER (WHERE refrigerant = 'R22') AS n_r22, "
    f"count(*) FILTER (WHERE refrigerant IS NOT NULL AND refrigerant NOT IN ('R410A', 'R22')) AS n_other, "
    f"count(*) FILTER (WHERE refrigerant IS NULL) AS n_missing FROM cur GROUP BY 1")

AGENCY_CITY_ROLLUP_SQL = (
    f"WITH {_CURRENT_SQL} SELECT 0 AS level, agency, city, count(*) AS n_rows FROM cur GROUP BY agency, city "
    f"UNION ALL SELECT 1, agency, NULL, count(*) FROM cur GROUP BY agency "
    f"UNION ALL SELECT 2, NULL, NULL, count(*) FROM cur")

TOP_INSTALLERS_PER_AGENCY_SQL = (
    f"WITH {_CURRENT_SQL}, c AS (SELECT agency, installer, count(*) AS n_rows FROM cur "
    f"WHERE agency IS NOT NULL AND installer IS NOT NULL GROUP BY 1, 2) "
    f"SELECT agency, installer, n_rows, CAST(1 + (SELECT count(*) FROM c c2 WHERE c2.agency = c.agency "
    f"AND c2.n_rows > c.n_rows) AS INTEGER) AS rank FROM c "
    f"WHERE 1 + (SELECT count(*) FROM c c2 WHERE c2.agency = c.agency AND c2.n_rows > c.n_rows) <= 5")

REPEATED_KEY_PRESSURE_GROUPS_SQL = (
    f"WITH {_CURRENT_SQL} SELECT feed, registration_number, liquid_pressure, count(*) AS n_rows, "
    f"count(DISTINCT suction_pressure) + max(CASE WHEN suction_pressure IS NULL THEN 1 ELSE 0 END) AS n_suction "
    f"FROM cur WHERE refrigerant IN ('R410A', 'R22') GROUP BY 1, 2, 3 HAVING count(*) >= 2")

_DEVIATION_SQL = (
    f"{published_ctes()}, dev AS (SELECT *, {parse_sql('condenser_temp')} - condenser_desired_temperature "
    f"AS condenser_deviation, {parse_sql('evaporator_temp')} - evaporator_desired_temperature "
    f"AS evaporator_deviation FROM pub)")

TEMPERATURE_DEVIATION_SQL = (
    f"WITH {_DEVIATION_SQL} SELECT registration_number, data_source, condenser_deviation, evaporator_deviation "
    f"FROM dev")

INSTALLER_DEVIATION_SUMMARY_SQL = (
    f"WITH {_DEVIATION_SQL} SELECT installer, count(*) AS n_rows, count(condenser_deviation) AS n_measured, "
    f"avg(condenser_deviation) AS mean_deviation, avg(abs(condenser_deviation)) AS mean_abs_deviation "
    f"FROM dev GROUP BY 1")

CROSS_FEED_REGISTRATIONS_SQL = (
    f"WITH {published_ctes()} SELECT registration_number, count(*) FILTER (WHERE data_source = 'calCERT') AS rows_a, "
    f"count(*) FILTER (WHERE data_source = 'CHEERS') AS rows_b FROM pub GROUP BY 1 "
    f"HAVING count(*) FILTER (WHERE data_source = 'calCERT') > 0 AND count(*) FILTER (WHERE data_source = 'CHEERS') > 0")

REVISION_LATENCY_SQL = (
    f"WITH {feed_ctes()}, fam AS (" + _union_feeds(
        "SELECT '{feed}' AS feed, " + STEM + " AS stem, " + REVISION + " AS rev, received_at FROM {norm} "
        "WHERE registration_number IS NOT NULL") + "), "
    "f AS (SELECT feed, stem, count(DISTINCT rev) AS n_revs, max(rev) AS current_revision, "
    "min(received_at) AS first_received_at FROM fam GROUP BY 1, 2) "
    "SELECT feed, stem, current_revision, first_received_at, winner_received_at, "
    "(epoch_us(winner_received_at) - epoch_us(first_received_at)) / 86400000000.0 AS latency_days FROM ("
    "SELECT f.*, (SELECT min(received_at) FROM fam WHERE fam.feed = f.feed AND fam.stem = f.stem "
    "AND fam.rev = f.current_revision) AS winner_received_at FROM f WHERE n_revs >= 2)")

MONTHLY_NEW_REGISTRATIONS_SQL = (
    f"WITH {feed_ctes()}, fam AS (" + _union_feeds(
        "SELECT '{feed}' AS feed, " + STEM + " AS stem, min(received_at) AS first_at FROM {norm} "
        "WHERE registration_number IS NOT NULL GROUP BY 1, 2") + ") "
    "SELECT feed, CAST(date_trunc('month', timezone('UTC', first_at)) AS DATE) AS month, count(*) AS n_new "
    "FROM fam GROUP BY 1, 2")

_ZONE_SQL = ("CASE WHEN regexp_full_match(climate_zone, '[0-9]{1,9}') THEN CAST(climate_zone AS INTEGER) "
             "WHEN regexp_full_match(climate_zone, 'CZ[0-9]{2}') THEN CAST(substr(climate_zone, 3, 2) AS INTEGER) END")

CLIMATE_ZONE_DEVIATION_SQL = (
    f"WITH {published_ctes()}, b AS (SELECT e.*, n.climate_zone FROM enr_b e JOIN (SELECT DISTINCT delivery_file, "
    f"line_no, climate_zone FROM norm_b) n USING (delivery_file, line_no)), "
    f"d AS (SELECT CASE WHEN z BETWEEN 1 AND 16 THEN z END AS zone, "
    f"{parse_sql('condenser_temp')} - condenser_desired_temperature AS dc, "
    f"{parse_sql('evaporator_temp')} - evaporator_desired_temperature AS de FROM (SELECT *, {_ZONE_SQL} AS z FROM b)) "
    f"SELECT zone, count(*) AS n_rows, count(dc) AS n_measured, avg(dc) AS mean_condenser_deviation, "
    f"avg(de) AS mean_evaporator_deviation FROM d GROUP BY 1")

INSPECTION_TO_LANDING_LAG_SQL = (
    f"WITH {feed_ctes()}, d AS (SELECT agency, CAST(timezone('UTC', received_at) AS DATE) AS landed, "
    f"CASE WHEN regexp_full_match(inspection_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN try_strptime(inspection_date, '%Y-%m-%d') "
    f"WHEN regexp_full_match(inspection_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    f"THEN try_strptime(inspection_date, '%m/%d/%Y') END AS inspected FROM cur_b), "
    f"l AS (SELECT agency, CAST(landed - CAST(inspected AS DATE) AS INTEGER) AS lag FROM d) "
    f"SELECT agency, count(*) AS n_rows, count(lag) AS n_dated, min(lag) AS min_lag, max(lag) AS max_lag, "
    f"avg(lag) AS mean_lag FROM l GROUP BY 1")


# ---------------------------------------------------------------------------
# Networks of companies.
# ---------------------------------------------------------------------------

def installer_rater_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installers and raters grouped into networks of companies that worked together
    on current inspections (connected components of the installer-rater graph)."""
    from frostline.operators.components import connected_components
    pairs = (_current_both(spark, tables_dir).where(F.col("installer").isNotNull() & F.col("rater").isNotNull())
             .select(F.concat(F.lit("installer:"), "installer").alias("u"),
                     F.concat(F.lit("rater:"), "rater").alias("v")).distinct())
    labels = connected_components(pairs)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    # One component often holds most companies: attach sizes with the salted group join.
    sized = join_group_values(labels, sizes.withColumn("__n", F.col("component_size")), ["component"],
                              ["component_size"], "__n")
    role = F.substring_index("node", ":", 1)
    return sized.select(
        role.alias("role"), F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("name"),
        "component", "component_size")
