-- Venue dimension: the typed-in sentinel, then curated venues keyed by id.
{star}
SELECT * FROM venue_dim
