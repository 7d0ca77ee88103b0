"""Date helpers with the weekday and week conventions of the reports.

Weekday is Monday = 0 .. Sunday = 6 (Spark's `dayofweek` has Sunday = 1, so it
is not used). Weeks run Monday to Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, and month abbreviations, January first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_ABBRS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def dow(d: Column) -> Column:
    """Weekday number, Monday = 0."""
    return F.weekday(d)


def week_start(d: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(d, F.weekday(d))


def week_end(d: Column) -> Column:
    """The Sunday on or after the day (a Sunday labels its own week)."""
    return F.date_add(d, 6 - F.weekday(d))


def month_end(d: Column) -> Column:
    return F.last_day(d)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def day_name(d: Column) -> Column:
    """Full English weekday name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1)


def month_abbr(d: Column) -> Column:
    """English three-letter month name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_ABBRS]), F.month(d))
