-- Performances and shows per venue member and named term; overlaps count in each.
{star}
SELECT CASE WHEN t.s IS NULL THEN 'Undefined' ELSE t.full_name END AS AcademicTermNameAndYear, v.VenueId, v.VenueName,
       CAST(count(*) AS BIGINT) AS Performances, CAST(count(DISTINCT f.ShowId) AS BIGINT) AS Shows,
       min(f.PerformanceDate) AS FirstDate, max(f.PerformanceDate) AS LastDate
FROM fact f
LEFT JOIN (SELECT CAST(start_at AS DATE) AS s, CAST(end_at AS DATE) AS e, full_name FROM (SELECT DISTINCT * FROM term_periods)) t
       ON t.s <= f.PerformanceDate AND f.PerformanceDate < t.e
JOIN venue_dim v ON v.VenueKey = f.VenueKey
GROUP BY 1, 2, 3
