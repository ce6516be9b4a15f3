-- Shows per cast size with average crew and band.
{star}
, per_show AS (SELECT DISTINCT ShowId, CountOfCast, CountOfCrew, CountOfBand FROM fact)
SELECT CountOfCast, CAST(count(*) AS BIGINT) AS Shows, CAST(avg(CountOfCrew) AS DOUBLE) AS AvgCrew,
       CAST(avg(CountOfBand) AS DOUBLE) AS AvgBand
FROM per_show GROUP BY 1
