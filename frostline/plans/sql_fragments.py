"""Building blocks of the SQL statements that state what each job returns.

The statements are written for DuckDB over the landed tables
registered as views under their table names. They use a different form from
the Spark plans on purpose: current rows by aggregate-and-join rather than by
the salted group join, and the curve lookup by correlated ``max``/``min``
subqueries rather than binned segments. Tests run both and compare.
"""

from __future__ import annotations

from frostline.feeds import BOTH_MARKERS, FEED_A, FEED_B, NA_MARKERS, FeedSpec
from frostline.functions.columns import DECIMAL_PATTERN


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _blank(column: str, markers) -> str:
    return f"CASE WHEN {column} IN ({_quoted(markers)}) THEN NULL ELSE {column} END"


def normalised_select(spec: FeedSpec, table: str | None = None, extra: str = "", as_delivered: tuple = ()) -> str:
    """SELECT of one feed with markers blanked and the fallback applied; columns named
    in ``as_delivered`` are left as delivered."""
    table = table or f"inspection_feed_{spec.name.lower()}"
    exprs = {}
    for c in spec.raw_columns:
        markers = BOTH_MARKERS if c in spec.both_markers else NA_MARKERS if c in spec.na_markers else None
        markers = None if c in as_delivered else markers
        exprs[c] = _blank(c, markers) if markers else c
    if spec.fallback:
        target, fallback = spec.fallback
        exprs[target] = f"COALESCE({exprs[target]}, {exprs[fallback]})"
    cols = ", ".join(f"{e} AS {c}" for c, e in exprs.items())
    more = "".join(f", {c}" for c in spec.extra_columns)
    return f"SELECT delivery_file, line_no, received_at, {cols}{more} FROM {table} {extra}"


STEM = "substr(registration_number, 1, length(registration_number) - 1)"
REVISION = "substr(registration_number, length(registration_number), 1)"


def current_select(normalised_cte: str) -> str:
    """Rows of ``normalised_cte`` whose key carries the family's greatest revision."""
    return (f"SELECT n.* FROM {normalised_cte} n JOIN ("
            f"SELECT {STEM} AS stem, max({REVISION}) AS rev FROM {normalised_cte} "
            f"WHERE registration_number IS NOT NULL GROUP BY 1) w "
            f"ON substr(n.registration_number, 1, length(n.registration_number) - 1) = w.stem "
            f"AND substr(n.registration_number, length(n.registration_number), 1) = w.rev")


def parse_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({column}), '{DECIMAL_PATTERN[1:-2]}') "
            f"THEN CAST(trim({column}) AS DOUBLE) END")


def offset_sql(value: str, refrigerant: str = "refrigerant") -> str:
    return (f"({value} - CASE WHEN {refrigerant} = 'R410A' THEN CAST(14.7 AS DOUBLE) "
            f"WHEN {refrigerant} = 'R22' THEN CAST(0.0 AS DOUBLE) END)")


KNOTS_CTE = ("knots AS (SELECT CAST(pressure_liquid_psig AS DOUBLE) AS x, sum(CAST(temp_f AS DOUBLE)) AS s, "
             "count(*) AS n FROM pt_curve GROUP BY 1), "
             "ends AS (SELECT min(x) AS lo, max(x) AS hi FROM knots)")


def clamp_sql(value: str) -> str:
    return (f"CASE WHEN {value} IS NULL THEN NULL ELSE "
            f"least(greatest({value}, (SELECT lo FROM ends)), (SELECT hi FROM ends)) END")


def bracket_mean_sql(clamped: str) -> str:
    """Row-weighted mean over the rows at the floor and ceiling knots of ``clamped``."""
    return (f"(SELECT sum(s) / sum(n) FROM knots k WHERE k.x = (SELECT max(x) FROM knots WHERE x <= {clamped}) "
            f"OR k.x = (SELECT min(x) FROM knots WHERE x >= {clamped}))")


def curated_columns(spec: FeedSpec, alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    return ", ".join(prefix + c for c in spec.curated_columns)


def enriched_select(spec: FeedSpec, current_cte: str) -> str:
    """Enriched rows of a current-rows CTE: supported refrigerants, two lookups, source tag."""
    liquid = clamp_sql(offset_sql(parse_sql("liquid_pressure")))
    suction = clamp_sql(offset_sql(parse_sql("suction_pressure")))
    return (f"SELECT {curated_columns(spec)}, "
            f"{bracket_mean_sql('lv')} AS condenser_desired_temperature, "
            f"{bracket_mean_sql('sv')} AS evaporator_desired_temperature, "
            f"'{spec.source_tag}' AS data_source FROM ("
            f"SELECT *, {liquid} AS lv, {suction} AS sv FROM {current_cte} "
            f"WHERE refrigerant IN ('R410A', 'R22'))")


def feed_ctes() -> str:
    """CTEs norm_a, norm_b, cur_a, cur_b shared by many of the statements."""
    return (f"norm_a AS ({normalised_select(FEED_A)}), norm_b AS ({normalised_select(FEED_B)}), "
            f"cur_a AS ({current_select('norm_a')}), cur_b AS ({current_select('norm_b')})")


PUBLISHED_SELECT_COLUMNS = ("registration_number, agency, city, zip_code, installer, rater, author, refrigerant, "
                            "liquid_pressure, condenser_temp, suction_pressure, evaporator_temp, "
                            "condenser_desired_temperature, evaporator_desired_temperature, data_source")


def published_ctes() -> str:
    """feed_ctes plus knots, ends, enr_a, enr_b and pub."""
    return (f"{feed_ctes()}, {KNOTS_CTE}, enr_a AS ({enriched_select(FEED_A, 'cur_a')}), "
            f"enr_b AS ({enriched_select(FEED_B, 'cur_b')}), "
            f"pub AS (SELECT {PUBLISHED_SELECT_COLUMNS} FROM enr_a UNION ALL "
            f"SELECT {PUBLISHED_SELECT_COLUMNS} FROM enr_b)")
