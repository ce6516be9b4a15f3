-- Society combination key of each clean range.
{star}
SELECT ShowId, PerformanceRangeStartDateTime, SocietyComboValueRaw, SocietyComboKey FROM keyed
