-- Fact keys that more than one performance would use.
{star}
SELECT PerformanceDate, PerformanceTimeKey, ResolvedVenueId AS VenueId, ShowId, CAST(count(*) AS BIGINT) AS RowCount
FROM fact GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
