-- Price bounds and head counts of each clean range.
{star}
SELECT ShowId, PerformanceRangeStartDateTime, PriceRaw, MinTicketPrice_GBP, MaxTicketPrice_GBP, CountOfCast, CountOfCrew, CountOfBand FROM keyed
