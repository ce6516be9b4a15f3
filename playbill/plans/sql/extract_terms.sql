-- Academic periods with bounds reduced to dates; repeats kept.
SELECT CAST(start_at AS DATE) AS TermStartDate, CAST(end_at AS DATE) AS TermEndDate,
       short_name AS TermNameShort, name AS TermName, full_name AS TermNameAndYear
FROM term_periods
