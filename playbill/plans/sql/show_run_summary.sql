-- Run of each performed show.
{star}
, rc AS (SELECT ShowId, count(*) AS n FROM keyed GROUP BY 1)
SELECT f.ShowId, min(f.PerformanceDateTimeStamp) AS FirstPerformance, max(f.PerformanceDateTimeStamp) AS LastPerformance,
       CAST(count(*) AS BIGINT) AS Performances, CAST(any_value(rc.n) AS BIGINT) AS Ranges,
       CAST(count(DISTINCT f.VenueKey) AS BIGINT) AS Venues
FROM fact f JOIN rc ON rc.ShowId = f.ShowId GROUP BY 1
