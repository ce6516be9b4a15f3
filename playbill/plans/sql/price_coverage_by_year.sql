-- Performed shows per academic year with a usable, free or no price.
{star}
, sy AS (SELECT DISTINCT ShowId, AcademicYearNum, MinTicketPrice_GBP AS mn FROM fact)
SELECT AcademicYearNum, CAST(count(*) AS BIGINT) AS Shows, CAST(count(mn) AS BIGINT) AS PricedShows,
       CAST(count(*) FILTER (WHERE mn = 0) AS BIGINT) AS FreeShows, CAST(count(*) - count(mn) AS BIGINT) AS UnpricedShows
FROM sy GROUP BY 1
