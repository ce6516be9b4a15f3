-- The performance fact.
{star}
SELECT PerformanceDateKey, PerformanceTimeKey, CAST(VenueKey AS BIGINT) AS VenueKey, SocietyComboKey, StoryKey, ShowId,
       PerformanceDateTimeStamp, MinTicketPrice_GBP, MaxTicketPrice_GBP, CountOfCast, CountOfCrew, CountOfBand
FROM fact
