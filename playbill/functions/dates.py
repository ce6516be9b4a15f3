"""Date and time expressions: repairing stored text, zone conversion and keys.

All expressions work on ``TIMESTAMP_NTZ`` and ``DATE`` values, so their results
do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse defaults: stored starts are UTC, the site is in the UK.
SOURCE_ZONE = "UTC"
LOCAL_ZONE = "Europe/London"

# Calendar bounds of the date dimension, both inclusive.
CALENDAR_FIRST = _dt.date(1914, 1, 1)
CALENDAR_LAST = _dt.date(2049, 12, 31)

# The academic year starts on 1 October.
ACADEMIC_YEAR_START_MONTH = 10

# Width of one time-of-day slot, in seconds.
SLOT_SECONDS = 300

_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; zero or unreadable text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def convert_zone(ts, source_zone: str = SOURCE_ZONE, target_zone: str = LOCAL_ZONE) -> Column:
    """Wall time in ``target_zone`` of a wall time in ``source_zone``, with historic offsets."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), _col(ts))


def repair_date_text(c) -> Column:
    """``yyyy-MM-dd`` text as a DATE.

    Day ``00`` means the last day of the previous month (``2020-03-00`` is
    2020-02-29); all-zero, NULL or unreadable text gives NULL.
    """
    c = _col(c)
    first_of_month = F.concat(F.substring(c, 1, 8), F.lit("01")).try_cast("date")
    return (
        F.when(~c.rlike(_DATE_TEXT), F.lit(None).cast("date"))
        .when(F.substring(c, 9, 2) == "00", F.date_sub(first_of_month, 1))
        .otherwise(c.try_cast("date"))
    )


def seconds_of_day(ts) -> Column:
    """Seconds after midnight of a TIMESTAMP_NTZ, as an int."""
    ts = _col(ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("int")


def slot_key(seconds, slot_seconds: int = SLOT_SECONDS) -> Column:
    """1-based key of the time slot containing ``seconds``, rounding down."""
    return (F.floor(_col(seconds) / F.lit(slot_seconds)) + 1).cast("long")


def date_key(d, first: _dt.date = CALENDAR_FIRST) -> Column:
    """1-based day number counted from ``first``."""
    return (F.datediff(_col(d), F.lit(first)) + 1).cast("long")


def date_of_key(k, first: _dt.date = CALENDAR_FIRST) -> Column:
    """Inverse of :func:`date_key`."""
    return F.date_add(F.lit(first), (_col(k) - 1).cast("int"))


def academic_year_num(d, start_month: int = ACADEMIC_YEAR_START_MONTH) -> Column:
    """Year in which the academic year containing ``d`` starts."""
    return F.year(F.add_months(_col(d), -(start_month - 1)))


def academic_month_num(d, start_month: int = ACADEMIC_YEAR_START_MONTH) -> Column:
    """Month number within the academic year, 1 for the starting month."""
    return F.month(F.add_months(_col(d), -(start_month - 1)))


def academic_year_label(year_num) -> Column:
    """``1999/00`` style label of an academic year number."""
    y = _col(year_num)
    return F.concat(y.cast("string"), F.lit("/"), F.lpad(F.pmod(y + 1, F.lit(100)).cast("string"), 2, "0"))


def at_time_of_day(d, seconds) -> Column:
    """TIMESTAMP_NTZ of day ``d`` at ``seconds`` after midnight."""
    return F.timestamp_add("SECOND", _col(seconds), _col(d).cast("timestamp_ntz"))
