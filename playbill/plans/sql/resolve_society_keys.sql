-- The society member of each list element.
{star}
SELECT * FROM resolved
