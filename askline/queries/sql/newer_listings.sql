-- In place of raw_listings: winning_rescrapes
SELECT * FROM prepare_analytical_listings
