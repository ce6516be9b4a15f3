-- Society dimension: three sentinels, then curated societies keyed by id.
{star}
SELECT * FROM society_dim
