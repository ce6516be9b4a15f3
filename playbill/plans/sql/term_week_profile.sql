-- Performances and shows per week of each named term, under both week numberings.
{star}
, terms AS (
  SELECT DISTINCT full_name AS n, CAST(start_at AS DATE) AS s, CAST(end_at AS DATE) AS e FROM term_periods
  WHERE full_name IS NOT NULL AND start_at IS NOT NULL AND end_at IS NOT NULL),
term_days AS (
  SELECT n, s, e, CAST(s + CAST(i AS INTEGER) AS DATE) AS d, dayofweek(CAST(s + CAST(i AS INTEGER) AS DATE)) AS w
  FROM terms, range(0, greatest(datediff('day', s, e), 0)) AS t(i)),
numbered AS (
  SELECT n, s, e, d, 'WeekNumInTerm_SunStart' AS k,
         CAST(sum(CASE WHEN w = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY n, s, e ORDER BY d) AS INTEGER) AS wk FROM term_days
  UNION ALL
  SELECT n, s, e, d, 'WeekNumInTerm_TueStart',
         CAST(sum(CASE WHEN w = 2 THEN 1 ELSE 0 END) OVER (PARTITION BY n, s, e ORDER BY d) AS INTEGER) FROM term_days)
SELECT n AS AcademicTermNameAndYear, s AS TermStartDate, e AS TermEndDate, k AS Numbering, wk AS WeekNumInTerm,
       min(d) AS FirstDate, CAST(count(f.ShowId) AS BIGINT) AS Performances, CAST(count(DISTINCT f.ShowId) AS BIGINT) AS Shows
FROM numbered LEFT JOIN fact f ON f.PerformanceDate = d
WHERE d BETWEEN DATE '1914-01-01' AND DATE '2049-12-31'
GROUP BY ALL
