-- Story key of each clean range.
{star}
SELECT ShowId, PerformanceRangeStartDateTime, PerformanceRangeEndDate, VenueId, StoryKey FROM keyed
