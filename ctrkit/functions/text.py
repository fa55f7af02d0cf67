"""Column expressions for raw text fields: missing-value tokens, decimal parsing and delimited splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value tokens of pandas' CSV reader: a whole, case-sensitive match makes a value missing.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def null_if_token(c: Column) -> Column:
    """Null when the value is null or one of NULL_TOKENS; the value unchanged otherwise."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_decimal(c: Column) -> Column:
    """The value as a double when it is a plain decimal number, else null (so '1d', 'inf', ' 5' give null)."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def split_all(c: Column, separator: str) -> Column:
    """Split on a literal one-character separator, keeping empty and trailing fields."""
    pattern = "\\" + separator if separator in ".$|()[]{}^?*+\\" else separator
    return F.split(c, pattern, -1)


def field(parts: Column, i: int) -> Column:
    """0-based element i of a split array, null when the array is shorter."""
    return F.get(parts, i)


def strip_blanks(c: Column) -> Column:
    """Remove whitespace at both ends of a line."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
