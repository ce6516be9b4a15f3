-- Venue member of each clean range.
{star}
SELECT ShowId, PerformanceRangeStartDateTime, VenueId, ResolvedVenueId, CAST(VenueKey AS BIGINT) AS VenueKey FROM keyed
