"""Scalar column expressions: raw-text parsing and calendar arithmetic."""

from feedspark.functions.calendar import DEFAULT_AS_OF, WEEKDAYS, active_days, as_date
from feedspark.functions.parse import (
    feed_date,
    has_non_ascii,
    hh_mm,
    hm_secs,
    hour_text,
    int_text,
    is_blank,
    num,
    or_empty,
    secs,
    strip,
    strip_or_empty,
    whole,
)

__all__ = [
    "DEFAULT_AS_OF",
    "WEEKDAYS",
    "active_days",
    "as_date",
    "feed_date",
    "has_non_ascii",
    "hh_mm",
    "hm_secs",
    "hour_text",
    "int_text",
    "is_blank",
    "num",
    "or_empty",
    "secs",
    "strip",
    "strip_or_empty",
    "whole",
]
