"""Column expressions that read the raw text of schedule feed members.

Every landed value is text exactly as published, so each typed reading goes
through one of these helpers.  They are plain Spark expressions: they run
inside whole-stage code generation and never call back into Python.  All
of them are null-safe and ANSI-safe (``try_cast`` / ``try_to_date``), so a
malformed value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal number: optional sign, digits with an optional point, an
# optional exponent.  Commas, letters, "NaN" and "inf" are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
EIGHT_DIGITS = r"^\d{8}$"
CLOCK_TIME = r"^\d\d:\d\d:\d\d$"
# Leading or trailing white space, as Python's str.strip understands it.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
NON_ASCII = r"[^\x00-\x7F]"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (null stays null).
    Text with a visible ASCII character at both ends is taken as it is."""
    c = col(c)
    visible = [F.substring(c, at, 1).between("!", "~") for at in (1, -1)]
    return F.when(visible[0] & visible[1], c).otherwise(F.regexp_replace(c, EDGE_SPACE, ""))


def strip_or_empty(c: Column | str) -> Column:
    """Trimmed text, null becomes the empty string."""
    return F.coalesce(strip(c), F.lit(""))


def or_empty(c: Column | str) -> Column:
    """Text as given, null becomes the empty string."""
    return F.coalesce(col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Null, or empty once spaces are trimmed.  Never null itself."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def num(c: Column | str) -> Column:
    """NUM(x): the trimmed text read as a double when it is a whole decimal
    number, else null.  A decimal comma or a unit suffix gives null."""
    t = F.trim(col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole(c: Column | str, dtype: str = "int") -> Column:
    """NUM(x) when it is a whole number, as an integer type, else null."""
    n = num(c)
    return F.when(n == F.floor(n), n.try_cast(dtype))


def int_text(c: Column | str) -> Column:
    """The trimmed text read as an integer when it is written as one."""
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def hour_text(t: Column | str) -> Column:
    """Text before the first colon of a time value."""
    return F.substring_index(col(t), ":", 1)


def secs(t: Column | str, clean: Callable[[Column], Column] = lambda c: c) -> Column:
    """SECS(t): h*3600 + m*60 + s for exactly three colon-separated integer
    parts; any hour is allowed (service days run past 24:00).  Else null.

    clean is applied first; it must leave HH:MM:SS as it is.  Such times, which
    are nearly all, are read by position, without taking them apart."""
    t = col(t)
    parts = F.split(clean(t), ":")
    # One expression for all three parts keeps the generated code small enough to be compiled.
    added = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 60 + int_text(part))
    return F.when(t.rlike(CLOCK_TIME), _clock(t, 1) * 3600 + _clock(t, 4) * 60 + _clock(t, 7)).otherwise(F.when(F.size(parts) == 3, added))


def _clock(t: Column, start: int) -> Column:
    return F.substring(t, start, 2).try_cast("long")


def hm_secs(t: Column | str) -> Column:
    """h*3600 + m*60 from the first two colon parts, seconds ignored."""
    parts = F.split(col(t), ":")
    h, m = (int_text(F.get(parts, i)) for i in range(2))
    return F.when(F.size(parts) >= 2, h * 3600 + m * 60)


def feed_date(c: Column | str) -> Column:
    """DATE(x): eight digits forming a valid yyyyMMdd date, else null."""
    c = col(c)
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def has_non_ascii(c: Column | str) -> Column:
    """True when the text holds a character above code point 127; null has none."""
    return F.coalesce(col(c).rlike(NON_ASCII), F.lit(False))


def hh_mm(t: Column | str) -> Column:
    """Display form HH:MM with the hour taken modulo 24 and minutes as written.
    Null when the hour is not an integer or there is no minute part."""
    parts = F.split(col(t), ":")
    h = int_text(F.get(parts, 0))
    m = F.get(parts, 1)
    return F.when(
        (F.size(parts) >= 2) & h.isNotNull(),
        F.format_string("%02d:%s", F.pmod(h, F.lit(24)), m),
    )
