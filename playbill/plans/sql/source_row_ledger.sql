-- Every source row by the first outcome that applies to it.
{star}
, ranges AS (
  SELECT sid AS ShowId, authorised, id, s, e,
         row_number() OVER (PARTITION BY sid, ts, e, venue_id, txt ORDER BY 1) AS nth
  FROM (SELECT p.sid, l.id, l.authorised, p.venue_id, CASE WHEN p.venue_id IS NULL THEN p.venue END AS txt,
               r.PerformanceRangeStartDateTime AS ts, CAST(r.PerformanceRangeStartDateTime AS DATE) AS s, r.PerformanceRangeEndDate AS e
        FROM (SELECT *, row_number() OVER () AS i FROM performance_ranges WHERE sid IS NOT NULL) p
        POSITIONAL JOIN r LEFT JOIN show_listings l ON l.id = p.sid)),
told AS (
  SELECT 'performance_ranges' AS SourceTable, ShowId,
         CASE WHEN id IS NULL THEN 'no_show' WHEN authorised IS DISTINCT FROM 1 THEN 'unpublished' WHEN nth > 1 THEN 'repeat'
              WHEN s IS NULL THEN 'no_start' WHEN e IS NULL THEN 'no_end' WHEN s > e THEN 'reversed'
              WHEN e < DATE '1914-01-01' OR s > DATE '2049-12-31' THEN 'outside_calendar' ELSE 'loaded' END AS Outcome
  FROM ranges
  UNION ALL SELECT 'performance_ranges', NULL, 'no_show' FROM performance_ranges WHERE sid IS NULL
  UNION ALL
  SELECT 'show_listings', id, CASE WHEN authorised IS DISTINCT FROM 1 THEN 'unpublished'
                                   WHEN id NOT IN (SELECT ShowId FROM fact) THEN 'no_performance' ELSE 'loaded' END
  FROM show_listings
  UNION ALL
  SELECT 'show_credits', c.sid,
         CASE WHEN l.id IS NULL THEN 'no_show' WHEN l.authorised IS DISTINCT FROM 1 THEN 'unpublished'
              WHEN c.type IS NULL OR c.type NOT IN ('cast', 'prod', 'band') THEN 'other_type' WHEN c.pid IS NULL THEN 'no_person'
              WHEN c.sid NOT IN (SELECT ShowId FROM fact) THEN 'no_performance'
              WHEN row_number() OVER (PARTITION BY c.sid, c.pid, c.type) > 1 THEN 'repeat' ELSE 'loaded' END
  FROM show_credits c LEFT JOIN show_listings l ON l.id = c.sid),
outcomes AS (
  SELECT 'show_listings' AS SourceTable, unnest(['unpublished', 'no_performance', 'loaded']) AS Outcome
  UNION ALL SELECT 'performance_ranges',
    unnest(['no_show', 'unpublished', 'repeat', 'no_start', 'no_end', 'reversed', 'outside_calendar', 'loaded'])
  UNION ALL SELECT 'show_credits',
    unnest(['no_show', 'unpublished', 'other_type', 'no_person', 'no_performance', 'repeat', 'loaded']))
SELECT SourceTable, Outcome, count(t.SourceTable) AS Rows, min(t.ShowId) AS FirstShowId
FROM outcomes o LEFT JOIN told t USING (SourceTable, Outcome) GROUP BY ALL
