"""Range operators: expanding closed date ranges into days and assigning intervals.

Spark plans a range join (``lo <= d <= hi``) as a nested loop. When one side
is a calendar, the same result comes from generating the days of each range
with ``sequence`` and ``explode``, which keeps the work proportional to the
output and needs no join at all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_days(
    df: DataFrame,
    start,
    end,
    first: _dt.date,
    last: _dt.date,
    day_col: str = "day",
) -> DataFrame:
    """One row per day ``d`` of each row with ``start <= d <= end`` and ``first <= d <= last``.

    NULL bounds and reversed ranges give no rows; ranges reaching past the
    calendar are clipped. The checks run before ``sequence``, which would count
    backwards on a reversed range.
    """
    s, e = _col(start), _col(end)
    lo = F.greatest(s, F.lit(first))
    hi = F.least(e, F.lit(last))
    usable = s.isNotNull() & e.isNotNull() & (lo <= hi)
    return df.where(usable).withColumn(day_col, F.explode(F.sequence(lo, hi)))


def usable_day_count(start, end, first: _dt.date, last: _dt.date) -> Column:
    """Number of days :func:`expand_days` produces for one range (0 when none)."""
    s, e = _col(start), _col(end)
    lo = F.greatest(s, F.lit(first))
    hi = F.least(e, F.lit(last))
    n = F.datediff(hi, lo) + 1
    return F.when(s.isNull() | e.isNull() | (n <= 0), F.lit(0)).otherwise(n)


def interval_days(
    df: DataFrame, start, end_exclusive, first: _dt.date, last: _dt.date, day_col: str = "day"
) -> DataFrame:
    """One row per day of each half-open interval ``start <= d < end``, within ``first`` to ``last``.

    Used to turn a short list of named periods into a day -> period mapping
    that joins on equality instead of a range condition.
    """
    s, e = _col(start), _col(end_exclusive)
    lo, hi = F.greatest(s, F.lit(first)), F.least(F.date_sub(e, 1), F.lit(last))
    return df.where(s.isNotNull() & e.isNotNull() & (lo <= hi)).withColumn(day_col, F.explode(F.sequence(lo, hi)))
