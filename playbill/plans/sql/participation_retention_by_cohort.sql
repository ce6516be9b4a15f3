-- People active again in the years after their first active academic year.
{star}
, active AS (
  SELECT DISTINCT c.pid, f.AcademicYearNum AS y FROM show_credits c JOIN fact f ON f.ShowId = c.sid
  WHERE c.type IN ('cast', 'prod', 'band') AND c.pid IS NOT NULL),
firsts AS (SELECT pid, min(y) AS y0 FROM active GROUP BY pid),
sizes AS (SELECT y0, count(*) AS n FROM firsts GROUP BY y0)
SELECT y0 AS FirstYear, CAST(y - y0 AS INTEGER) AS YearsSince, CAST(count(*) AS BIGINT) AS People,
       CAST(any_value(n) AS BIGINT) AS CohortSize, count(*) / any_value(n) AS Share
FROM active JOIN firsts USING (pid) JOIN sizes USING (y0) GROUP BY 1, 2
