-- In place of raw_listings: canonical_adverts
SELECT * FROM analytical_listings
