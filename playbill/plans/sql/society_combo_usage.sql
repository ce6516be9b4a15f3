-- Members, shows and performances per society combination.
{star}
, mem AS (SELECT SocietyComboKey, count(*) AS n FROM bridge GROUP BY 1),
sh AS (SELECT replace(replace(socs_list, ',null', ''), '[null]', '[]') AS txt, count(DISTINCT id) AS n
       FROM shows WHERE socs_list IS NOT NULL GROUP BY 1),
pf AS (SELECT SocietyComboKey, count(*) AS n FROM fact GROUP BY 1)
SELECT k.SocietyComboValueRaw, CAST(coalesce(mem.n, 0) AS BIGINT) AS Members, CAST(coalesce(sh.n, 0) AS BIGINT) AS Shows,
       CAST(coalesce(pf.n, 0) AS BIGINT) AS Performances
FROM combo_keys k LEFT JOIN mem USING (SocietyComboKey) LEFT JOIN sh ON sh.txt = k.SocietyComboValueRaw
LEFT JOIN pf USING (SocietyComboKey)
