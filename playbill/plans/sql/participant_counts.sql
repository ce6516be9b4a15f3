-- Distinct cast, production team and band members per published show with credits.
SELECT sid AS ShowId,
       CAST(count(DISTINCT CASE WHEN type = 'cast' THEN pid END) AS BIGINT) AS CountOfCast,
       CAST(count(DISTINCT CASE WHEN type = 'prod' THEN pid END) AS BIGINT) AS CountOfCrew,
       CAST(count(DISTINCT CASE WHEN type = 'band' THEN pid END) AS BIGINT) AS CountOfBand
FROM show_credits WHERE sid IN (SELECT id FROM show_listings WHERE authorised = 1)
GROUP BY sid
