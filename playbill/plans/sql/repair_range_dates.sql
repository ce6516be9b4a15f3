-- Parsed local starts and repaired ends of each distinct (start, end) text pair.
WITH p AS (SELECT DISTINCT start_at, repeat_until FROM performance_ranges),
t AS (
  SELECT start_at, repeat_until,
         timezone('Europe/London', timezone('UTC',
           CASE WHEN regexp_full_match(start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(start_at AS TIMESTAMP) END)) AS loc,
         CASE WHEN NOT regexp_full_match(repeat_until, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN NULL
              WHEN substr(repeat_until, 9, 2) = '00'
                THEN CAST(TRY_CAST(substr(repeat_until, 1, 8) || '01' AS DATE) - INTERVAL 1 DAY AS DATE)
              ELSE TRY_CAST(repeat_until AS DATE) END AS end_date
  FROM p)
SELECT start_at AS StartRaw, repeat_until AS EndRaw, CAST(loc AS TIMESTAMP) AS StartLocal,
       CAST(loc AS DATE) AS StartLocalDate,
       CAST(hour(loc) * 3600 + minute(loc) * 60 + second(loc) AS INTEGER) AS StartLocalSeconds,
       end_date AS EndDate
FROM t
