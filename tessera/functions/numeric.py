"""Numeric parsing, ratios and flag-driven choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, _col, strip

INTEGER_LITERAL = r"^[+-]?[0-9]+$"
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_integer(c: ColumnOrName, type_name: str = "int") -> Column:
    """A plain integer literal (optional sign and digits, outer white space ignored).

    Anything else, including ``''``, ``'4.0'`` and out-of-range values, gives NULL.
    """
    text = strip(_col(c).cast("string"))
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast(type_name))


def parse_decimal(c: ColumnOrName, precision: int = 18, scale: int = 5) -> Column:
    """A decimal literal rounded half up to ``scale`` places; anything else gives NULL."""
    text = strip(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast(f"decimal({precision},{scale})"))


def is_integer_literal(c: ColumnOrName) -> Column:
    return F.coalesce(strip(c).rlike(INTEGER_LITERAL), F.lit(False))


def is_decimal_literal(c: ColumnOrName) -> Column:
    return F.coalesce(strip(c).rlike(DECIMAL_LITERAL), F.lit(False))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Floating-point division; a zero or missing divisor gives NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_away(c: ColumnOrName, scale: int = 0) -> Column:
    """Round half away from zero (``round`` uses HALF_UP on the magnitude)."""
    return F.round(_col(c), scale)


def first_flagged(pairs: Sequence[tuple[ColumnOrName, ColumnOrName]]) -> Column:
    """The value of the first pair whose flag is true.

    When every flag before the last pair is false, the last value is taken whatever its
    flag says; reaching a NULL flag first gives NULL.
    """
    *head, (last_value, _) = pairs
    result: Column = _col(last_value)
    for value, flag in reversed(head):
        f = _col(flag)
        result = F.when(f, _col(value)).when(~f, result)
    return result
