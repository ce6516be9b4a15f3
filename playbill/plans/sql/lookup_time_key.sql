-- Five-minute slot of each clean range's local start, rounding down.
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
  FROM r JOIN shows s ON r.ShowId = s.id)
SELECT ShowId, PerformanceRangeStartDateTime,
       CAST(hour(PerformanceRangeStartDateTime) * 3600 + minute(PerformanceRangeStartDateTime) * 60
            + second(PerformanceRangeStartDateTime) AS INTEGER) AS PerformanceTime,
       CAST(floor((hour(PerformanceRangeStartDateTime) * 3600 + minute(PerformanceRangeStartDateTime) * 60
            + second(PerformanceRangeStartDateTime)) / 300) + 1 AS BIGINT) AS PerformanceTimeKey
FROM clean
