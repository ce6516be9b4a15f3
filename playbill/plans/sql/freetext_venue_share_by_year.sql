-- Share of performances at a typed-in or unknown venue per academic year.
{star}
SELECT AcademicYearNum, CAST(count(*) AS BIGINT) AS Performances,
       CAST(count(*) FILTER (WHERE VenueKey = 1) AS BIGINT) AS SentinelPerformances,
       CAST(count(*) FILTER (WHERE VenueKey = 1) AS DOUBLE) / count(*) AS SentinelShare
FROM fact GROUP BY 1
