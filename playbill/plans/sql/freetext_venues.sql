-- Distinct venue texts where no curated venue was chosen (order not compared).
SELECT DISTINCT venue AS VenueNameRaw FROM performance_ranges WHERE venue_id IS NULL OR venue_id = 0
