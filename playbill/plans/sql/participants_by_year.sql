-- Distinct people and shows per academic year and credit type.
{star}
, sy AS (SELECT DISTINCT ShowId, AcademicYearNum FROM fact),
cr AS (SELECT DISTINCT sid AS ShowId, type, pid FROM show_credits
       WHERE type IN ('cast', 'prod', 'band') AND pid IS NOT NULL AND sid IN (SELECT id FROM shows)),
j AS (SELECT sy.AcademicYearNum, cr.type, cr.pid, cr.ShowId FROM cr JOIN sy USING (ShowId))
SELECT AcademicYearNum, type AS ParticipantType, CAST(count(DISTINCT pid) AS BIGINT) AS People,
       CAST(count(DISTINCT ShowId) AS BIGINT) AS Shows FROM j GROUP BY 1, 2
UNION ALL
SELECT AcademicYearNum, 'all', CAST(count(DISTINCT pid) AS BIGINT), CAST(count(DISTINCT ShowId) AS BIGINT) FROM j GROUP BY 1
