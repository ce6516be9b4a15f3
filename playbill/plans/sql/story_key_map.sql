-- Raw story triples with the key of their cleaned story.
{star}
SELECT DISTINCT s.title AS StoryNameRaw, s.author AS StoryAuthorRaw, NULLIF(s.category, '') AS StoryType, d.StoryKey
FROM shows s LEFT JOIN story_dim d ON d.StoryName IS NOT DISTINCT FROM s.title
     AND d.StoryAuthor = coalesce(NULLIF(trim(s.author, ' '), ''), 'Unknown Author')
     AND d.StoryType IS NOT DISTINCT FROM CASE WHEN NULLIF(s.category, '') = '0' THEN 'drama' ELSE NULLIF(s.category, '') END
