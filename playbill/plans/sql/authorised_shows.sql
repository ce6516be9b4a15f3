-- Published show listings, unchanged.
SELECT * FROM show_listings WHERE authorised = 1
