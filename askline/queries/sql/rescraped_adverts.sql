-- Each later sighting once, laid out like a scrape.
SELECT DISTINCT rescrape_id AS source_order, * EXCLUDE (rescrape_id, received_at) FROM listing_rescrapes
