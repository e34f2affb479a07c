"""Token clean-up for loosely typed customer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export uses for a missing value; matched exactly (case and
# white space included), as pandas' default ``na_values`` does.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Leading or trailing white space in the Unicode sense (tab, no-break space...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A decimal number: optional sign, digits with optional fraction (or a point
# and digits), optional exponent.  ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"


def null_tokens_to_null(c: Column) -> Column:
    """Null where the text is one of NULL_TOKENS, else the text unchanged."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove surrounding Unicode white space; inner space is kept."""
    return F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")


def normalize_token(c: Column) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    return F.lower(strip_space(c))


def parse_number(c: Column) -> Column:
    """Text to double: numbers and infinities parse, anything else is null."""
    t = strip_space(c)
    neg = F.startswith(t, F.lit("-"))
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN),
              F.when(neg, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def is_finite(c: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_zero(c: Column) -> Column:
    """The value when finite, else 0.0 (null, NaN and infinities)."""
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))
