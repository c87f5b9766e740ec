"""Parsing, cleaning and calendar expressions for the booking sheets.

Every helper returns a native Column expression (no Python UDFs), so the
optimizer can fold, push down and code-generate them.  Spark runs with ANSI
mode on, so parsing uses the ``try_*`` family: text that does not parse
becomes NULL instead of failing a task on one bad cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "java_trim", "is_blank", "default_if_blank", "strip_quotes",
    "status_flag", "parse_int", "to_number", "parse_java_date", "parse_any_date",
    "date_key", "key_to_date", "weekday0", "is_weekend", "semester", "is_q4",
    "safe_ratio", "clip_lower", "percent_label", "month_start", "JAVA_DATE_PATTERN",
]

# Java's String.trim() removes every character with code 0 to 32, not just spaces.
_EDGE_CTRL = r"^[\x00-\x20]+|[\x00-\x20]+$"
_ALL_CTRL = r"^[\x00-\x20]*$"

# Java Date.toString() text: weekday, month, day, time, zone word, year,
# for example 'Sat Jan 01 00:00:00 WAT 2022'.
JAVA_DATE_PATTERN = (r"^[\x00-\x20]*[A-Za-z]{3}[\x00-\x20]+([A-Za-z]{3})[\x00-\x20]+(\d{1,2})"
                     r"[\x00-\x20]+(\d{1,2}:\d{2}:\d{2})[\x00-\x20]+\S+[\x00-\x20]+(\d{4})[\x00-\x20]*$")
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_INT_TEXT = r"^[+-]?\d+$"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Trim characters 0-32 from both ends, as Java's ``String.trim``."""
    return F.regexp_replace(col_of(c), _EDGE_CTRL, "")


def is_blank(c) -> Column:
    """True for NULL, empty, or text made only of characters 0-32."""
    c = col_of(c)
    return c.isNull() | c.rlike(_ALL_CTRL)


def default_if_blank(c, default: str = "Unknown") -> Column:
    """NULL or blank text becomes ``default``; other values stay untrimmed."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def strip_quotes(c, default: str = "Unknown") -> Column:
    """Remove every double quote; NULL becomes ``default``."""
    return F.coalesce(F.regexp_replace(col_of(c), '"', ""), F.lit(default))


def status_flag(c, value: str = "cancelled", case_sensitive: bool = False) -> Column:
    """1 when the status equals ``value`` (lower-cased unless case-sensitive), else 0.

    No trimming: ``'cancelled '`` does not match.  NULL gives 0.
    """
    c = col_of(c)
    probe = c if case_sensitive else F.lower(c)
    return F.when(probe == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def parse_int(c, blank=None, dtype: str = "int") -> Column:
    """Integer text, trimmed Java-style.

    NULL or blank text gives ``blank`` (NULL by default, 0 for measures).
    Text that is not an integer gives NULL rather than aborting the job.
    """
    t = java_trim(col_of(c))
    parsed = F.when(t.rlike(_INT_TEXT), t.try_cast(dtype))
    if blank is None:
        return parsed
    return F.when(is_blank(col_of(c)), F.lit(blank).cast(dtype)).otherwise(parsed)


def to_number(c) -> Column:
    """Trimmed decimal text as DOUBLE; anything else ('n/a', 'NaN', '4,5', '') is NULL."""
    t = java_trim(col_of(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_java_date(c) -> Column:
    """Parse Java ``Date.toString()`` text to a wall-clock TIMESTAMP.

    Weekday and zone word are ignored (Spark rejects ``EEE`` when parsing, and
    the zone word is not an offset); blank or other text gives NULL.
    """
    c = col_of(c)
    text = F.regexp_replace(c, JAVA_DATE_PATTERN, "$1 $2 $3 $4")
    return F.when(c.rlike(JAVA_DATE_PATTERN), F.try_to_timestamp(text, F.lit("MMM d H:mm:ss yyyy")))


def parse_any_date(c) -> Column:
    """Java date text, or ISO ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss``."""
    c = col_of(c)
    iso = F.when(c.rlike(_ISO_DATE), F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))
    return F.coalesce(parse_java_date(c), iso)


def date_key(d) -> Column:
    """Date to its ``yyyyMMdd`` integer key."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k) -> Column:
    """``yyyyMMdd`` integer key back to a DATE (NULL when not a real date)."""
    k = col_of(k)
    return F.try_make_date(F.floor(k / 10000).cast("int"),
                           (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int")) \
        if hasattr(F, "try_make_date") else F.make_date(
            F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
            (k % 100).cast("int"))


def weekday0(d) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6 (``dayofweek`` counts from Sunday = 1)."""
    return F.weekday(col_of(d)).cast("int")


def is_weekend(d) -> Column:
    return (weekday0(d) >= 5).cast("int")


def semester(d) -> Column:
    return F.when(F.month(col_of(d)) <= 6, 1).otherwise(2)


def is_q4(d) -> Column:
    return (F.quarter(col_of(d)) == 4).cast("int")


def month_start(d) -> Column:
    return F.trunc(col_of(d), "month")


def safe_ratio(a, b, default=None) -> Column:
    """``a / b``; ``default`` (NULL unless given) when ``b`` is 0 or NULL."""
    r = F.try_divide(col_of(a), col_of(b))
    return r if default is None else F.coalesce(r, F.lit(default))


def clip_lower(c, lo: float = 0.0) -> Column:
    """``max(c, lo)`` that keeps NULL as NULL (``greatest`` would return ``lo``)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(c, F.lit(lo)))


def percent_label(c, digits: int = 2) -> Column:
    """Render a percentage as text such as ``12.4%`` (half-even rounding)."""
    return F.concat(F.bround(col_of(c), digits).cast("string"), F.lit("%"))
