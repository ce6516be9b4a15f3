-- The date dimension with academic terms (latest-starting period where several match).
{star},
spine AS (SELECT CAST(i + 1 AS BIGINT) AS DateKey, CAST(DATE '1914-01-01' + CAST(i AS INTEGER) AS DATE) AS d
          FROM range(0, 49674) AS t(i)),
term_rows AS (SELECT CAST(start_at AS DATE) AS s, CAST(end_at AS DATE) AS e, short_name, name, full_name FROM term_periods),
term_pick AS (
  SELECT sp.d, arg_max(struct_pack(a := t.short_name, b := t.name, c := t.full_name),
                       struct_pack(x := t.s, y := -datediff('day', DATE '1970-01-01', t.e), z1 := t.short_name, z2 := t.name, z3 := t.full_name)) AS t
  FROM spine sp JOIN term_rows t ON t.s <= sp.d AND sp.d < t.e GROUP BY sp.d),
date_dim AS (
  SELECT sp.DateKey, sp.d AS DateValue,
         strftime(sp.d, '%Y-%m-%d') AS DateDisplay_YMD, strftime(sp.d, '%d/%m/%Y') AS DateDisplay_DMY,
         strftime(sp.d, '%-d %b. %Y') AS DateDescriptionShort, strftime(sp.d, '%d %B, %Y') AS DateDescriptionLong,
         CAST(year(sp.d) AS INTEGER) AS CalendarYearNum,
         CAST(year(sp.d - INTERVAL 9 MONTH) AS INTEGER) AS AcademicYearNum,
         strftime(sp.d, '%Y') AS CalendarYear,
         CAST(year(sp.d - INTERVAL 9 MONTH) AS VARCHAR) || '/' || lpad(CAST((year(sp.d - INTERVAL 9 MONTH) + 1) % 100 AS VARCHAR), 2, '0') AS AcademicYear,
         CASE WHEN tp.d IS NULL THEN 'Undefined' ELSE tp.t.a END AS AcademicTermNameShort, CASE WHEN tp.d IS NULL THEN 'Undefined' ELSE tp.t.b END AS AcademicTermName,
         CASE WHEN tp.d IS NULL THEN 'Undefined' ELSE tp.t.c END AS AcademicTermNameAndYear,
         strftime(sp.d, '%B') AS MonthName, strftime(sp.d, '%b') AS MonthNameShort,
         CAST(month(sp.d) AS INTEGER) AS MonthNumInCY, CAST(month(sp.d - INTERVAL 9 MONTH) AS INTEGER) AS MonthNumInAY,
         strftime(sp.d, '%B %Y') AS MonthNameWithCY,
         strftime(sp.d, '%B') || ' ' || CAST(year(sp.d - INTERVAL 9 MONTH) AS VARCHAR) AS MonthNameWithAY,
         strftime(sp.d, '%A') AS DayOfWeekName, strftime(sp.d, '%a') AS DayOfWeekNameShort,
         CAST(dayofweek(sp.d) + 1 AS INTEGER) AS DayNumInWeek_SunSat,
         CAST((dayofweek(sp.d) + 5) % 7 + 1 AS INTEGER) AS DayNumInWeek_TuesMon,
         CASE WHEN dayofweek(sp.d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS DayIsWeekend_Desc,
         CAST(day(sp.d) AS INTEGER) AS DayNumInMonth,
         CAST((dayofyear(sp.d) + 7 - (dayofweek(sp.d) + 1)) // 7 AS INTEGER) AS WeekNumInCY_SunStart,
         0 AS WeekNumInCY_TueStart, 0 AS WeekNumInAY_SunStart, 0 AS WeekNumInAY_TueStart,
         0 AS WeekNumInTerm_SunStart, 0 AS WeekNumInTerm_TueStart
  FROM spine sp LEFT JOIN term_pick tp ON tp.d = sp.d)
SELECT * FROM date_dim
