-- Curated societies under warehouse names.
SELECT id AS SocietyId, name AS SocietyName, shortname AS SocietyNameShort, college AS SocietyAffiliatedCollege
FROM societies
