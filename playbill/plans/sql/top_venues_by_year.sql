-- The five busiest curated venues per academic year.
{star}
, pv AS (SELECT f.AcademicYearNum, v.VenueId, v.VenueName, CAST(count(*) AS BIGINT) AS Performances
         FROM fact f JOIN venue_dim v ON v.VenueKey = f.VenueKey WHERE f.VenueKey <> 1 GROUP BY 1, 2, 3),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY AcademicYearNum ORDER BY Performances DESC, VenueId) AS INTEGER) AS Rank FROM pv)
SELECT AcademicYearNum, Rank, VenueId, VenueName, Performances FROM rk WHERE Rank <= 5
