-- The scrape without placeholders and exact-text reposts.
SELECT * FROM raw_listings WHERE source_order IN (SELECT source_order FROM remove_reposts WHERE outcome = 'kept')
