-- Every sighting of a listing with all its advert columns, its arrival, and its number from the latest backwards.
SELECT adverts.* EXCLUDE (origin, origin_id), staleness
FROM (
    SELECT 'raw' AS origin, * RENAME (source_order AS origin_id) FROM raw_listings
    UNION ALL BY NAME SELECT DISTINCT 'rescrape' AS origin, * RENAME (rescrape_id AS origin_id) FROM listing_rescrapes
) adverts JOIN ranked_sightings USING (origin, origin_id)
