-- One row per performance day of each clean range.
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
  FROM performance_ranges),
clean AS (
  SELECT DISTINCT r.PerformanceRangeStartDateTime, r.PerformanceRangeEndDate, r.VenueId, r.VenueNameRaw,
         replace(replace(s.socs_list, ',null', ''), '[null]', '[]') AS SocietyComboValueRaw,
         s.title AS StoryNameRaw, s.author AS StoryAuthorRaw, s.category AS StoryType, r.ShowId,
         NULLIF(s.prices, '') AS PriceRaw
  FROM r JOIN shows s ON r.ShowId = s.id),
b AS (
  SELECT *, CAST(PerformanceRangeStartDateTime AS DATE) AS s_date,
         greatest(CAST(PerformanceRangeStartDateTime AS DATE), DATE '1914-01-01') AS lo,
         least(PerformanceRangeEndDate, DATE '2049-12-31') AS hi
  FROM clean WHERE PerformanceRangeStartDateTime IS NOT NULL AND PerformanceRangeEndDate IS NOT NULL),
days AS (
  SELECT b.*, CAST(b.lo + CAST(i AS INTEGER) AS DATE) AS d
  FROM b, range(0, CASE WHEN b.hi >= b.lo THEN datediff('day', b.lo, b.hi) + 1 ELSE 0 END) AS t(i))
SELECT ShowId, PerformanceRangeStartDateTime,
       CAST(datediff('day', DATE '1914-01-01', d) + 1 AS BIGINT) AS PerformanceDateKey,
       CAST(d AS TIMESTAMP) + (PerformanceRangeStartDateTime - CAST(s_date AS TIMESTAMP)) AS PerformanceDateTimeStamp
FROM days
