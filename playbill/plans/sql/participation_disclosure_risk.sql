-- People by the size of the group whose record of shows, credit types and role counts is the same.
WITH entries AS (
  SELECT pid, sid, type, count(DISTINCT role) AS roles FROM show_credits
  WHERE type IN ('cast', 'prod', 'band') AND pid IS NOT NULL AND sid IN (SELECT id FROM show_listings WHERE authorised = 1)
  GROUP BY ALL),
records AS (SELECT pid, count(*) AS Entries, list((sid, type, roles) ORDER BY sid, type) AS record FROM entries GROUP BY pid),
alike AS (SELECT Entries, record, count(*) AS GroupSize FROM records GROUP BY ALL)
SELECT Entries, GroupSize, CAST(sum(GroupSize) AS BIGINT) AS People FROM alike GROUP BY ALL
