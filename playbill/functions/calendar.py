"""Calendar and time-of-day attributes of the date and time dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playbill.functions import dates as D

UNDEFINED_TERM = "Undefined"


def date_attributes(
    d: str = "DateValue", start_month: int = D.ACADEMIC_YEAR_START_MONTH
) -> tuple[list[Column], list[Column]]:
    """Calendar, academic-year and week attributes of a DATE column, in dimension order.

    Returns the columns that come before the three term names and those that
    come after them; the term names are assigned from the term table.
    """
    c = F.col(d)
    ay = D.academic_year_num(c, start_month)
    dow = F.dayofweek(c)
    return [
        F.date_format(c, "yyyy-MM-dd").alias("DateDisplay_YMD"),
        F.date_format(c, "dd/MM/yyyy").alias("DateDisplay_DMY"),
        F.date_format(c, "d MMM. yyyy").alias("DateDescriptionShort"),
        F.date_format(c, "dd MMMM, yyyy").alias("DateDescriptionLong"),
        F.year(c).alias("CalendarYearNum"),
        ay.alias("AcademicYearNum"),
        F.date_format(c, "yyyy").alias("CalendarYear"),
        D.academic_year_label(ay).alias("AcademicYear"),
    ], [
        F.date_format(c, "MMMM").alias("MonthName"),
        F.date_format(c, "MMM").alias("MonthNameShort"),
        F.month(c).alias("MonthNumInCY"),
        D.academic_month_num(c, start_month).alias("MonthNumInAY"),
        F.date_format(c, "MMMM yyyy").alias("MonthNameWithCY"),
        F.concat(F.date_format(c, "MMMM"), F.lit(" "), ay.cast("string")).alias("MonthNameWithAY"),
        F.date_format(c, "EEEE").alias("DayOfWeekName"),
        F.date_format(c, "EEE").alias("DayOfWeekNameShort"),
        dow.alias("DayNumInWeek_SunSat"),
        (F.pmod(dow - 3, F.lit(7)) + 1).alias("DayNumInWeek_TuesMon"),
        F.when(dow.isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("DayIsWeekend_Desc"),
        F.dayofmonth(c).alias("DayNumInMonth"),
        # Sunday-start week of the calendar year, 0 before the first Sunday.
        F.floor((F.dayofyear(c) + 7 - dow) / 7).cast("int").alias("WeekNumInCY_SunStart"),
        # Week numbers the warehouse declares but never fills.
        F.lit(0).alias("WeekNumInCY_TueStart"),
        F.lit(0).alias("WeekNumInAY_SunStart"),
        F.lit(0).alias("WeekNumInAY_TueStart"),
        F.lit(0).alias("WeekNumInTerm_SunStart"),
        F.lit(0).alias("WeekNumInTerm_TueStart"),
    ]


def time_of_day_fuzzy(hour) -> Column:
    """Part of the day by hour: Night, Morning, Afternoon, Early Evening, Late Evening."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when(h <= 6, "Night")
        .when(h <= 11, "Morning")
        .when(h <= 17, "Afternoon")
        .when(h <= 20, "Early Evening")
        .otherwise("Late Evening")
    )


def time_attributes(seconds: str = "_s", slot_seconds: int = D.SLOT_SECONDS) -> list[Column]:
    """Time dimension columns of a slot start given in seconds after midnight.

    Built from integer arithmetic rather than timestamp formatting, so that no
    slot is shifted by a daylight-saving gap of the session zone.
    """
    s = F.col(seconds)
    hour = F.floor(s / 3600).cast("int")
    minute = F.pmod(F.floor(s / 60), F.lit(60)).cast("int")
    second = F.pmod(s, F.lit(60)).cast("int")
    hour12 = (F.pmod(hour + 11, F.lit(12)) + 1).cast("int")
    am_pm = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return [
        D.slot_key(s, slot_seconds).alias("TimeKey"),
        F.concat_ws(":", two(hour), two(minute), two(second)).alias("TimeValue"),
        F.concat(hour12.cast("string"), F.lit(":"), two(minute), am_pm).alias("TimeDisplay_12hr"),
        F.concat(hour.cast("string"), F.lit(":"), two(minute)).alias("TimeDisplay_24hr"),
        hour12.alias("HourNum_12hr"),
        hour.alias("HourNum_24hr"),
        minute.alias("MinuteNum"),
        am_pm.alias("AmOrPm"),
        time_of_day_fuzzy(hour).alias("TimeOfDayFuzzy"),
    ]
