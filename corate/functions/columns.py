"""Column expressions used across operators.

All of these stay inside Spark's JVM expressions, so they compile into
whole-stage code and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a fraction alone), optional exponent.
DECIMAL_NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def is_valid_rating(rating: Column) -> Column:
    """True when the rating is a number: not null and not NaN."""
    return rating.isNotNull() & ~F.isnan(rating)


def strip_ascii_space(text: Column) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` removes only spaces)."""
    return F.regexp_replace(text, f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def is_blank(text: Column) -> Column:
    """True for an empty string or one made only of ASCII white space."""
    return text.rlike(f"^{ASCII_SPACE_CLASS}*$")


def parse_finite_number(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_NUMBER_PATTERN) & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def cosine(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine from a dot product and two squared norms; exactly 0 when the dot product is 0."""
    return F.when(dot == 0, F.lit(0.0)).otherwise(dot / F.sqrt(norm_a * norm_b))


def rank_key(similarity: Column, digits: int = 12) -> Column:
    """Similarity rounded for ranking.

    Mathematically equal cosines computed along different paths can differ in
    the last bits; rounding far below the data's resolution makes such ties
    exact, so the tie rule (smaller ID first) decides them.
    """
    return F.round(similarity, digits)
