-- Performances and shows by weekday and part of the day.
{star}
SELECT CAST(dayofweek(PerformanceDate) + 1 AS INTEGER) AS DayNumInWeek_SunSat, strftime(PerformanceDate, '%A') AS DayOfWeekName,
       CASE WHEN PerformanceTime // 3600 <= 6 THEN 'Night' WHEN PerformanceTime // 3600 <= 11 THEN 'Morning'
            WHEN PerformanceTime // 3600 <= 17 THEN 'Afternoon' WHEN PerformanceTime // 3600 <= 20 THEN 'Early Evening'
            ELSE 'Late Evening' END AS TimeOfDayFuzzy,
       CAST(count(*) AS BIGINT) AS Performances, CAST(count(DISTINCT ShowId) AS BIGINT) AS Shows
FROM days GROUP BY 1, 2, 3
