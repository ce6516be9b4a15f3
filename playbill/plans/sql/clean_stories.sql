-- Raw story triples with their cleaned form.
WITH s AS (SELECT DISTINCT title, author, NULLIF(category, '') AS category
           FROM show_listings WHERE authorised = 1)
SELECT title AS StoryNameRaw, author AS StoryAuthorRaw, category AS StoryTypeRaw, title AS StoryName,
       coalesce(NULLIF(trim(author, ' '), ''), 'Unknown Author') AS StoryAuthor,
       CASE WHEN category = '0' THEN 'drama' ELSE category END AS StoryType
FROM s
