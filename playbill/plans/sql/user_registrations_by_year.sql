-- Accounts by registration year and email class.
WITH u AS (
  SELECT CAST(registered_at AS DATE) AS reg, CAST(last_login_at AS DATE) AS login,
         CASE WHEN lower(email) LIKE '%cam.ac.uk' THEN 'cam.ac.uk'
              WHEN lower(email) LIKE '%@cantab.net' THEN 'cantab.net' ELSE 'other' END AS dom
  FROM site_users)
SELECT CAST(year(reg) AS INTEGER) AS RegistrationYear, dom AS UserEmailDomain,
       CAST(count(*) AS BIGINT) AS Users, CAST(count(*) FILTER (WHERE login IS NULL) AS BIGINT) AS NeverLoggedIn
FROM u GROUP BY 1, 2
