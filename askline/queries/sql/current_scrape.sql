-- Each listing's latest state, laid out like a scrape.
SELECT row_number() OVER (ORDER BY listing_id) AS source_order, * EXCLUDE (received_at, staleness)
FROM whole_sightings WHERE staleness = 1
