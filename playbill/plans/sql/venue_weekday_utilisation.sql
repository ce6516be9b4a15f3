-- Performances and shows per curated venue, academic year and weekday.
{star}
SELECT f.AcademicYearNum, v.VenueId, v.VenueName, CAST(dayofweek(f.PerformanceDate) + 1 AS INTEGER) AS DayNumInWeek_SunSat,
       strftime(f.PerformanceDate, '%A') AS DayOfWeekName, CAST(count(*) AS BIGINT) AS Performances,
       CAST(count(DISTINCT f.ShowId) AS BIGINT) AS Shows
FROM fact f JOIN venue_dim v ON v.VenueKey = f.VenueKey WHERE f.VenueKey <> 1 GROUP BY 1, 2, 3, 4, 5
