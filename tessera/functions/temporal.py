"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, _col


def from_epoch_ms(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def from_epoch_ms_truncated(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds."""
    return F.date_trunc("second", F.timestamp_millis(_col(c)))


def weekday_number(c: ColumnOrName, convention: str = "sunday0") -> Column:
    """Day of week under one of three numberings.

    ``sunday0``: Sunday = 0 .. Saturday = 6; ``sunday1``: Sunday = 1 .. Saturday = 7;
    ``monday0``: Monday = 0 .. Sunday = 6.
    """
    col = _col(c)
    if convention == "sunday0":
        return F.dayofweek(col) - 1
    if convention == "sunday1":
        return F.dayofweek(col)
    if convention == "monday0":
        return F.weekday(col)
    raise ValueError(f"unknown weekday convention {convention!r}")


def time_parts(c: ColumnOrName, weekday: str = "sunday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    col = _col(c)
    return {
        "hour": F.hour(col),
        "day": F.dayofmonth(col),
        "week": F.weekofyear(col),
        "month": F.month(col),
        "year": F.year(col),
        "weekday": weekday_number(col, weekday),
    }


def format_date(c: ColumnOrName) -> Column:
    """Date or timestamp to ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Date from three text or numeric columns; an impossible date gives NULL."""
    text = F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"), _col(day).cast("string"))
    return F.try_to_date(text, "y-M-d")


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; unparsable text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_timestamp(c: ColumnOrName, fmt: str | None = None) -> Column:
    """Text to timestamp; unparsable text gives NULL.  ``Z`` in a pattern reads ``+0000``."""
    if fmt is None:
        return F.try_to_timestamp(_col(c))
    return F.try_to_timestamp(_col(c), F.lit(fmt))
