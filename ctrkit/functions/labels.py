"""Label rules of the three single-file logs. Text that is missing or not a decimal number counts as 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctrkit.functions.text import null_if_token, parse_decimal


def _number(raw: Column) -> Column:
    return F.coalesce(parse_decimal(null_if_token(raw)), F.lit(0.0))


def _truncated(raw: Column) -> Column:
    # try_cast from double truncates toward zero; out-of-range numbers give 0.
    return F.coalesce(_number(raw).try_cast("int"), F.lit(0))


def display_label(raw: Column) -> Column:
    """Truncate toward zero, not made binary: '2' stays 2, '-1' stays -1, '0.5' gives 0."""
    return _truncated(raw)


def mobile_label(raw: Column) -> Column:
    """Truncate, then 1 when not zero, however large the number is."""
    return F.when(F.abs(_number(raw)) >= 1, F.lit(1)).otherwise(F.lit(0))


def search_label(raw: Column) -> Column:
    """1 when the click count is above zero (0.5 gives 1)."""
    return F.when(_number(raw) > 0, F.lit(1)).otherwise(F.lit(0))


LABEL_RULES = {"display": display_label, "mobile": mobile_label, "search": search_label}
