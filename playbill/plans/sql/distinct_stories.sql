-- Distinct raw story triples of published shows; empty category as NULL.
SELECT DISTINCT title AS StoryNameRaw, author AS StoryAuthorRaw, NULLIF(category, '') AS StoryType
FROM show_listings WHERE authorised = 1
