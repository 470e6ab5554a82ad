"""Column expressions shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only; tabs and line
    breaks stay, and a value of spaces only becomes the empty string."""
    return F.trim(_col(c))


def clean_upper(c: str | Column) -> Column:
    return F.upper(trim_spaces(c))


def clean_lower(c: str | Column) -> Column:
    return F.lower(trim_spaces(c))


def text_key(*parts: str | Column) -> Column:
    """``a-b`` text key; null when any part is null (``concat`` propagates
    nulls, unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def packed_key(c: str | Column) -> tuple[Column, Column]:
    """A text key as two values that take half the space and are equal only for
    equal keys: the 32 hexadecimal digits that it starts with, as bytes, and the
    rest.  Without such digits all of it is the rest, which alone is null for a null
    key."""
    key = _col(c).cast("string")
    starts = key.rlike("^[0-9a-f]{32}")
    return F.when(starts, F.unhex(F.left(key, F.lit(32)))).otherwise(F.lit(b"")), F.when(starts, F.substring(key, 33, 2**31 - 1)).otherwise(key)


def unpacked_key(digits: str | Column, rest: str | Column) -> Column:
    """The key that :func:`packed_key` made these two values from."""
    return F.concat(F.lower(F.hex(_col(digits))), _col(rest))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar dates crossed from ``start`` to ``end`` (23:00 to 01:00 the
    next day is 1); null if either side is null."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def is_late_delivery(delivered: str | Column, estimated: str | Column) -> Column:
    """Null without a delivery time; true when delivered after the estimate;
    false otherwise, including when there is no estimate."""
    d, e = _col(delivered), _col(estimated)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(d > e, F.lit(False)))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


def is_delivered(status: str | Column = "order_status") -> Column:
    """Delivered means the cleaned status is exactly ``delivered``."""
    return _col(status) == F.lit("delivered")


def _micros_of_day(c: Column) -> Column:
    return (
        F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if earlier), computed
    from calendar days and time of day so that wall-clock timestamps without
    a zone never pass through the session time zone."""
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return days * F.lit(86_400_000_000) + _micros_of_day(e) - _micros_of_day(s)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours as a double (fractions kept, negatives kept)."""
    return micros_between(start, end) / F.lit(3.6e9)
