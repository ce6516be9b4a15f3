-- Yearly summary of the flat table with measures reduced per show first.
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
  FROM spine sp LEFT JOIN term_pick tp ON tp.d = sp.d),
slots AS (SELECT i * 300 AS s FROM range(0, 288) AS t(i)),
time_dim AS (
  SELECT CAST(s // 300 + 1 AS BIGINT) AS TimeKey,
         lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s // 60) % 60 AS VARCHAR), 2, '0') || ':00' AS TimeValue,
         CAST((s // 3600 + 11) % 12 + 1 AS VARCHAR) || ':' || lpad(CAST((s // 60) % 60 AS VARCHAR), 2, '0')
           || CASE WHEN s // 3600 < 12 THEN 'AM' ELSE 'PM' END AS TimeDisplay_12hr,
         CAST(s // 3600 AS VARCHAR) || ':' || lpad(CAST((s // 60) % 60 AS VARCHAR), 2, '0') AS TimeDisplay_24hr,
         CAST((s // 3600 + 11) % 12 + 1 AS INTEGER) AS HourNum_12hr, CAST(s // 3600 AS INTEGER) AS HourNum_24hr,
         CAST((s // 60) % 60 AS INTEGER) AS MinuteNum, CASE WHEN s // 3600 < 12 THEN 'AM' ELSE 'PM' END AS AmOrPm,
         CASE WHEN s // 3600 <= 6 THEN 'Night' WHEN s // 3600 <= 11 THEN 'Morning' WHEN s // 3600 <= 17 THEN 'Afternoon'
              WHEN s // 3600 <= 20 THEN 'Early Evening' ELSE 'Late Evening' END AS TimeOfDayFuzzy
  FROM slots),
flat AS (
  SELECT f.PerformanceDateTimeStamp, f.ShowId, f.MinTicketPrice_GBP, f.MaxTicketPrice_GBP, f.CountOfCast, f.CountOfCrew,
         f.CountOfBand, st.StoryKey, st.StoryName, st.StoryAuthor, st.StoryType, b.SocietyDisplaySortOrder,
         so.SocietyKey, so.SocietyId, so.SocietyName, so.SocietyNameShort, so.SocietyAffiliatedCollege,
         v.VenueKey, v.VenueId, v.VenueName, v.VenueNameShort, v.VenueAffiliatedCollege, v.VenueLatitude, v.VenueLongitude,
         dd.* EXCLUDE (DateKey, DateValue), dd.DateKey, dd.DateValue, tm.*
  FROM fact f
  JOIN date_dim dd ON f.PerformanceDateKey = dd.DateKey
  JOIN time_dim tm ON f.PerformanceTimeKey = tm.TimeKey
  JOIN bridge b ON f.SocietyComboKey = b.SocietyComboKey
  JOIN society_dim so ON b.SocietyKey = so.SocietyKey
  JOIN venue_dim v ON f.VenueKey = v.VenueKey
  JOIN story_dim st ON f.StoryKey = st.StoryKey
  WHERE dd.AcademicYearNum >= 2004)
, per_show AS (
  SELECT AcademicYear, ShowId, max(MinTicketPrice_GBP) AS mn, max(MaxTicketPrice_GBP) AS mx,
         max(CountOfCast) AS c, max(CountOfCrew) AS w, max(CountOfBand) AS b
  FROM flat GROUP BY 1, 2),
m AS (
  SELECT AcademicYear, CAST(avg(mn) AS DOUBLE) AS AvgMinPrice, CAST(avg(mx) AS DOUBLE) AS AvgMaxPrice,
         min(mn) AS LowestPrice, max(mx) AS HighestPrice, CAST(sum(c) AS BIGINT) AS TotalCast,
         CAST(sum(w) AS BIGINT) AS TotalCrew, CAST(sum(b) AS BIGINT) AS TotalBand
  FROM per_show GROUP BY 1),
a AS (
  SELECT AcademicYear, CAST(count(DISTINCT (ShowId, PerformanceDateTimeStamp, VenueId)) AS BIGINT) AS Performances,
         CAST(count(DISTINCT ShowId) AS BIGINT) AS Shows, CAST(count(DISTINCT VenueId) AS BIGINT) AS Venues,
         CAST(count(DISTINCT SocietyId) AS BIGINT) AS Societies
  FROM flat GROUP BY 1)
SELECT a.AcademicYear, a.Performances, a.Shows, a.Venues, a.Societies, m.AvgMinPrice, m.AvgMaxPrice,
       m.LowestPrice, m.HighestPrice, m.TotalCast, m.TotalCrew, m.TotalBand
FROM a JOIN m USING (AcademicYear)
