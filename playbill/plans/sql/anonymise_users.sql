-- Accounts reduced to dates and an email class.
SELECT id AS UserId, CAST(registered_at AS DATE) AS UserRegisteredDateValue,
       CAST(last_login_at AS DATE) AS UserLatestLoginDateValue,
       CASE WHEN lower(email) LIKE '%cam.ac.uk' THEN 'cam.ac.uk'
            WHEN lower(email) LIKE '%@cantab.net' THEN 'cantab.net'
            ELSE 'other' END AS UserEmailDomain
FROM site_users
