-- Cited society ids that match no curated society.
{star}
, invalid AS (SELECT DISTINCT SocietyComboValueRaw, SocietyId FROM combos
              WHERE SocietyId IS NOT NULL AND SocietyId NOT IN (SELECT id FROM societies))
SELECT i.SocietyId, CAST(count(DISTINCT s.id) AS BIGINT) AS Shows, min(s.id) AS FirstShowId
FROM invalid i JOIN shows s ON replace(replace(s.socs_list, ',null', ''), '[null]', '[]') = i.SocietyComboValueRaw
GROUP BY 1
