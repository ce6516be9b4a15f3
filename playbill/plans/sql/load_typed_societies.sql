-- Society members with one per typed-in name, keyed by id and name, and the lists that name each.
{star}
, members AS (
  SELECT SocietyId, SocietyName, SocietyNameShort, SocietyAffiliatedCollege FROM society_dim WHERE SocietyId <> -1
  UNION ALL
  SELECT DISTINCT -1, SocietyNameRaw, 'Freetext', 'N/A' FROM combos WHERE SocietyNameRaw IS NOT NULL),
named AS (
  SELECT DISTINCT c.SocietyComboKey, r.ResolvedSocietyId AS id, CASE WHEN r.ResolvedSocietyId = -1 THEN c.SocietyNameRaw END AS nm
  FROM combos c JOIN resolved r USING (SocietyComboKey, SocietyDisplaySortOrder))
SELECT CAST(row_number() OVER (ORDER BY m.SocietyId, encode(m.SocietyName)) AS BIGINT) AS SocietyKey, m.*,
       (SELECT count(*) FROM named n WHERE n.id = m.SocietyId AND (n.id <> -1 OR n.nm = m.SocietyName)) AS Combos
FROM members m
