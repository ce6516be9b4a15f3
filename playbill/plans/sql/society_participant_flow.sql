-- Moves of people from one show's societies to those of their next show.
{star}
, firsts AS (SELECT ShowId, min(PerformanceDateTimeStamp) AS t FROM fact GROUP BY ShowId),
taken AS (
  SELECT DISTINCT c.pid, f.ShowId, f.t FROM show_credits c JOIN firsts f ON f.ShowId = c.sid
  WHERE c.type IN ('cast', 'prod', 'band') AND c.pid IS NOT NULL),
moves AS (SELECT pid, ShowId AS a, lead(ShowId) OVER (PARTITION BY pid ORDER BY t, ShowId) AS b FROM taken),
of_show AS (
  SELECT DISTINCT s.ShowId, r.ResolvedSocietyId AS soc FROM show_attrs s JOIN resolved r USING (SocietyComboKey)
  WHERE r.ResolvedSocietyId IS NOT NULL)
SELECT x.soc AS FromSocietyId, y.soc AS ToSocietyId, count(*) AS Moves, count(DISTINCT pid) AS People
FROM moves m JOIN of_show x ON x.ShowId = m.a JOIN of_show y ON y.ShowId = m.b GROUP BY ALL
