"""Column expressions shared by all jobs.

Everything here is a built-in Spark expression, so it stays in the JVM and
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.feeds import BOTH_MARKERS, NA_MARKERS, REFRIGERANT_OFFSETS, FeedSpec

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Exponents, 'NaN' and 'Infinity' are not readings.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_markers(c, markers) -> Column:
    """The value, or null when it is exactly one of ``markers`` (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def fill_from_fallback(c, fallback) -> Column:
    """The value, or ``fallback`` where the value is missing."""
    return F.coalesce(_col(c), _col(fallback))


def key_stem(key) -> Column:
    """All but the last character of a registration number; null stays null."""
    k = _col(key)
    return F.substring(k, F.lit(1), F.length(k) - 1)


def key_revision(key) -> Column:
    """The last character of a registration number; null stays null."""
    k = _col(key)
    return F.substring(k, -1, 1)


def key_compose(stem, revision) -> Column:
    """Stem followed by revision; null when either is null."""
    return F.concat(_col(stem), _col(revision))


def parse_decimal(c) -> Column:
    """A reading as a double: surrounding spaces removed, then a plain decimal
    number; anything else (markers, words, 'NaN', null) gives null, and so does a
    number too large for a double."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(t.try_cast("double")) < float("inf")), t.try_cast("double"))


def reading_offset(refrigerant) -> Column:
    """The amount subtracted from a reading of this refrigerant before the lookup."""
    r = _col(refrigerant)
    expr = None
    for name, offset in REFRIGERANT_OFFSETS.items():
        expr = (F.when(r == name, F.lit(float(offset))) if expr is None
                else expr.when(r == name, F.lit(float(offset))))
    return expr


def adjusted_reading(text, refrigerant) -> Column:
    """Parsed reading minus the refrigerant's offset, in double arithmetic."""
    return parse_decimal(text) - reading_offset(refrigerant)


def plain_number(c) -> Column:
    """A double as the shortest plain decimal text with at least one fractional digit
    (96.0, 38.25, 0.0005). Only numbers beyond 38 digits keep their exponent."""
    text = _col(c).cast("string")
    digits = F.coalesce(_col(c).try_cast("decimal(38,20)").cast("string"), _col(c).try_cast("decimal(38,1)").cast("string"))
    plain = F.regexp_replace(digits, r"(\.[0-9]+?)0+\z", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def fold_company_name(c) -> Column:
    """Lower-cased with full Unicode case rules, trimmed, inner white space runs collapsed."""
    lowered = F.lower(_col(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def fold_refrigerant(c) -> Column:
    """Upper-cased with every space and hyphen removed: 'r-410a ' folds to 'R410A'."""
    return F.regexp_replace(F.upper(_col(c)), "[ -]", "")


def normalise_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Blank each column's missing-value markers and apply the feed's fallback.

    One projection: columns not named by the spec pass through unchanged.
    """
    replaced = {}
    for name in spec.both_markers:
        if name in df.columns:
            replaced[name] = blank_markers(name, BOTH_MARKERS)
    for name in spec.na_markers:
        if name in df.columns:
            replaced[name] = blank_markers(name, NA_MARKERS)
    if spec.fallback:
        target, fallback = spec.fallback
        replaced[target] = fill_from_fallback(replaced.get(target, F.col(target)),
                                              replaced.get(fallback, F.col(fallback)))
    return df.withColumns(replaced)


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def padded(c) -> Column:
    """True when a non-empty value starts or ends with white space (Unicode's, as in
    ``fold_company_name``)."""
    return _col(c).rlike(r"(?U)^\s|\s\z")


def split_to_columns(c, names) -> list[Column]:
    """A comma-packed text split into named columns, empty fields kept as empty text
    and absent fields null."""
    parts = F.split(_col(c), ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]
