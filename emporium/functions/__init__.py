"""Reusable column expressions; all are built-in Spark functions, so they
stay inside whole-stage code generation."""

from emporium.functions.columns import (
    calendar_days,
    clean_lower,
    clean_upper,
    hours_between,
    is_delivered,
    is_late_delivery,
    micros_between,
    month_start,
    packed_key,
    text_key,
    trim_spaces,
    unpacked_key,
)

__all__ = [
    "calendar_days",
    "clean_lower",
    "clean_upper",
    "hours_between",
    "is_delivered",
    "is_late_delivery",
    "micros_between",
    "month_start",
    "packed_key",
    "text_key",
    "trim_spaces",
    "unpacked_key",
]
