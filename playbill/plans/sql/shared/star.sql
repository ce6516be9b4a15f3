WITH shows AS (SELECT * FROM show_listings WHERE authorised = 1),
r AS (
  SELECT CAST(timezone('Europe/London', timezone('UTC',
           CASE WHEN regexp_full_match(start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(start_at AS TIMESTAMP) END)) AS TIMESTAMP) AS PerformanceRangeStartDateTime,
         CASE WHEN NOT regexp_full_match(repeat_until, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN NULL
              WHEN substr(repeat_until, 9, 2) = '00'
                THEN CAST(TRY_CAST(substr(repeat_until, 1, 8) || '01' AS DATE) - INTERVAL 1 DAY AS DATE)
              ELSE TRY_CAST(repeat_until AS DATE) END AS PerformanceRangeEndDate,
         venue_id AS VenueId, CASE WHEN venue_id IS NULL THEN venue END AS VenueNameRaw, sid AS ShowId
  FROM performance_ranges WHERE sid IS NOT NULL),
core AS (SELECT DISTINCT * FROM r WHERE ShowId IN (SELECT id FROM shows)),
story_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY StoryAuthor NULLS FIRST, StoryName NULLS FIRST, StoryType NULLS FIRST) AS BIGINT) AS StoryKey,
         StoryName, StoryAuthor, StoryType
  FROM (SELECT DISTINCT title AS StoryName, coalesce(NULLIF(trim(author, ' '), ''), 'Unknown Author') AS StoryAuthor,
               CASE WHEN NULLIF(category, '') = '0' THEN 'drama' ELSE NULLIF(category, '') END AS StoryType
        FROM shows)),
combo_keys AS (
  SELECT '[]' AS SocietyComboValueRaw, CAST(1 AS BIGINT) AS SocietyComboKey
  UNION ALL
  SELECT txt, CAST(1 + row_number() OVER (ORDER BY txt) AS BIGINT)
  FROM (SELECT DISTINCT replace(replace(socs_list, ',null', ''), '[null]', '[]') AS txt FROM shows
        WHERE socs_list IS NOT NULL AND replace(replace(socs_list, ',null', ''), '[null]', '[]') <> '[]')),
venue_dim AS (
  SELECT CAST(1 AS BIGINT) AS VenueKey, CAST(-1 AS BIGINT) AS VenueId, 'Freetext Venue' AS VenueName,
         'Freetext' AS VenueNameShort, 'None' AS VenueAffiliatedCollege,
         CAST(52.21273 AS DECIMAL(7, 5)) AS VenueLatitude, CAST(0.12038 AS DECIMAL(8, 5)) AS VenueLongitude
  UNION ALL
  SELECT CAST(1 + row_number() OVER (ORDER BY id) AS BIGINT), id, name,
         coalesce(shortname, substr(name, 1, 50)), coalesce(college, 'None'),
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 5) AS DECIMAL(7, 5)),
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 5) AS DECIMAL(8, 5))
  FROM venues),
society_dim AS (
  SELECT * FROM (VALUES (CAST(1 AS BIGINT), CAST(-1 AS BIGINT), 'Freetext Society', 'Freetext', 'N/A'),
                        (2, -2, 'Invalid Society Id', 'Invalid', 'N/A'),
                        (3, -3, 'No Society Specified', 'None', 'N/A'))
         AS t(SocietyKey, SocietyId, SocietyName, SocietyNameShort, SocietyAffiliatedCollege)
  UNION ALL
  SELECT CAST(3 + row_number() OVER (ORDER BY id) AS BIGINT), id, name, shortname, coalesce(college, 'N/A')
  FROM societies),
elements AS (
  SELECT k.SocietyComboValueRaw, k.SocietyComboKey, CAST(i + 1 AS INTEGER) AS SocietyDisplaySortOrder,
         json_extract(k.SocietyComboValueRaw, '$[' || i || ']') AS e
  FROM combo_keys k,
       range(0, CASE WHEN k.SocietyComboValueRaw <> '[]' AND json_valid(k.SocietyComboValueRaw)
                      AND json_type(k.SocietyComboValueRaw) = 'ARRAY'
                     THEN CAST(json_array_length(k.SocietyComboValueRaw) AS BIGINT) ELSE 0 END) AS t(i)),
combos AS (
  SELECT '[]' AS SocietyComboValueRaw, CAST(1 AS BIGINT) AS SocietyComboKey, CAST(1 AS INTEGER) AS SocietyDisplaySortOrder,
         CAST(NULL AS BIGINT) AS SocietyId, CAST(NULL AS VARCHAR) AS SocietyNameRaw
  UNION ALL
  SELECT SocietyComboValueRaw, SocietyComboKey, SocietyDisplaySortOrder,
         CASE WHEN json_type(e) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e AS BIGINT) END,
         CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END
  FROM elements),
resolved AS (
  SELECT c.SocietyComboValueRaw, c.SocietyComboKey, c.SocietyDisplaySortOrder,
         CAST(CASE WHEN c.SocietyComboValueRaw = '[]' THEN -3 WHEN d.SocietyKey IS NOT NULL THEN c.SocietyId
                   WHEN c.SocietyId IS NOT NULL THEN -2 WHEN c.SocietyNameRaw IS NOT NULL THEN -1 END AS BIGINT) AS ResolvedSocietyId,
         CAST(CASE WHEN c.SocietyComboValueRaw = '[]' THEN 3 WHEN d.SocietyKey IS NOT NULL THEN d.SocietyKey
                   WHEN c.SocietyId IS NOT NULL THEN 2 WHEN c.SocietyNameRaw IS NOT NULL THEN 1 END AS BIGINT) AS SocietyKey
  FROM combos c LEFT JOIN society_dim d ON d.SocietyId = c.SocietyId AND d.SocietyKey > 3),
bridge AS (
  SELECT SocietyComboKey, SocietyKey, CAST(min(SocietyDisplaySortOrder) AS INTEGER) AS SocietyDisplaySortOrder
  FROM resolved WHERE SocietyKey IS NOT NULL GROUP BY 1, 2),
counts AS (
  SELECT sid AS ShowId,
         CAST(count(DISTINCT CASE WHEN type = 'cast' THEN pid END) AS BIGINT) AS CountOfCast,
         CAST(count(DISTINCT CASE WHEN type = 'prod' THEN pid END) AS BIGINT) AS CountOfCrew,
         CAST(count(DISTINCT CASE WHEN type = 'band' THEN pid END) AS BIGINT) AS CountOfBand
  FROM show_credits WHERE sid IN (SELECT id FROM shows) GROUP BY sid),
price_amounts AS (
  SELECT id,
         list_filter(
           list_transform(
             list_filter(regexp_extract_all(
               regexp_replace(
                 CASE WHEN regexp_matches(NULLIF(prices, ''), '(drink|wine|beer|free online booking)', 'i') THEN NULLIF(prices, '')
                      ELSE regexp_replace(NULLIF(prices, ''), 'free', '£0', 'gi') END,
                 'donation', '£0', 'gi'), '[0-9.]+'),
               lambda x: regexp_full_match(x, '[0-9]+\.?[0-9]*')),
             lambda x: TRY_CAST(x AS DECIMAL(38, 2))),
           lambda v: v IS NOT NULL AND v <= 9999999.99) AS a
  FROM shows),
show_attrs AS (
  SELECT s.id AS ShowId, sd.StoryKey, ck.SocietyComboKey,
         CAST(list_min(p.a) AS DECIMAL(9, 2)) AS MinTicketPrice_GBP, CAST(list_max(p.a) AS DECIMAL(9, 2)) AS MaxTicketPrice_GBP,
         coalesce(c.CountOfCast, 0) AS CountOfCast, coalesce(c.CountOfCrew, 0) AS CountOfCrew,
         coalesce(c.CountOfBand, 0) AS CountOfBand,
         replace(replace(s.socs_list, ',null', ''), '[null]', '[]') AS SocietyComboValueRaw,
         s.title AS StoryNameRaw, s.author AS StoryAuthorRaw, s.category AS StoryTypeRaw, NULLIF(s.prices, '') AS PriceRaw
  FROM shows s
  LEFT JOIN story_dim sd ON sd.StoryName = s.title
       AND sd.StoryAuthor = coalesce(NULLIF(trim(s.author, ' '), ''), 'Unknown Author')
       AND sd.StoryType = CASE WHEN NULLIF(s.category, '') = '0' THEN 'drama' ELSE NULLIF(s.category, '') END
  LEFT JOIN combo_keys ck ON ck.SocietyComboValueRaw = replace(replace(s.socs_list, ',null', ''), '[null]', '[]')
  LEFT JOIN counts c ON c.ShowId = s.id
  LEFT JOIN price_amounts p ON p.id = s.id),
keyed AS (
  SELECT core.*, a.StoryKey, a.SocietyComboKey, a.MinTicketPrice_GBP, a.MaxTicketPrice_GBP,
         a.CountOfCast, a.CountOfCrew, a.CountOfBand, a.SocietyComboValueRaw, a.StoryNameRaw, a.StoryAuthorRaw,
         a.StoryTypeRaw, a.PriceRaw,
         coalesce(v.VenueKey, 1) AS VenueKey,
         CAST(CASE WHEN v.VenueKey IS NOT NULL THEN core.VenueId ELSE -1 END AS BIGINT) AS ResolvedVenueId,
         CAST(hour(core.PerformanceRangeStartDateTime) * 3600 + minute(core.PerformanceRangeStartDateTime) * 60
              + second(core.PerformanceRangeStartDateTime) AS INTEGER) AS PerformanceTime,
         CAST(CAST(core.PerformanceRangeStartDateTime AS DATE) AS DATE) AS s_date
  FROM core JOIN show_attrs a ON a.ShowId = core.ShowId
  LEFT JOIN venue_dim v ON v.VenueId = core.VenueId AND v.VenueKey > 1),
bounds AS (
  SELECT *, greatest(s_date, DATE '1914-01-01') AS lo, least(PerformanceRangeEndDate, DATE '2049-12-31') AS hi
  FROM keyed WHERE s_date IS NOT NULL AND PerformanceRangeEndDate IS NOT NULL),
days AS (
  SELECT b.*, CAST(b.lo + CAST(i AS INTEGER) AS DATE) AS PerformanceDate
  FROM bounds b, range(0, CASE WHEN b.hi >= b.lo THEN datediff('day', b.lo, b.hi) + 1 ELSE 0 END) AS t(i)),
fact AS (
  SELECT CAST(datediff('day', DATE '1914-01-01', PerformanceDate) + 1 AS BIGINT) AS PerformanceDateKey,
         CAST(floor(PerformanceTime / 300) + 1 AS BIGINT) AS PerformanceTimeKey,
         VenueKey, SocietyComboKey, StoryKey, ShowId,
         CAST(PerformanceDate AS TIMESTAMP) + to_seconds(PerformanceTime) AS PerformanceDateTimeStamp,
         MinTicketPrice_GBP, MaxTicketPrice_GBP, CountOfCast, CountOfCrew, CountOfBand,
         PerformanceDate, ResolvedVenueId,
         CAST(year(PerformanceDate - INTERVAL 9 MONTH) AS INTEGER) AS AcademicYearNum
  FROM days)
