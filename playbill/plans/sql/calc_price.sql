-- Lowest and highest amount of each distinct price text of clean ranges.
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
, p AS (SELECT DISTINCT PriceRaw FROM clean WHERE PriceRaw IS NOT NULL),
n AS (
  SELECT PriceRaw,
         regexp_replace(
           CASE WHEN regexp_matches(PriceRaw, '(drink|wine|beer|free online booking)', 'i') THEN PriceRaw
                ELSE regexp_replace(PriceRaw, 'free', '£0', 'gi') END,
           'donation', '£0', 'gi') AS CleanText
  FROM p),
a AS (
  SELECT PriceRaw,
         list_filter(
           list_transform(
             list_filter(regexp_extract_all(CleanText, '[0-9.]+'), lambda x: regexp_full_match(x, '[0-9]+\.?[0-9]*')),
             lambda x: TRY_CAST(x AS DECIMAL(38, 2))),
           lambda v: v IS NOT NULL AND v <= 9999999.99) AS amounts
  FROM n)
SELECT PriceRaw, CAST(list_min(amounts) AS DECIMAL(9, 2)) AS MinPrice, CAST(list_max(amounts) AS DECIMAL(9, 2)) AS MaxPrice
FROM a
