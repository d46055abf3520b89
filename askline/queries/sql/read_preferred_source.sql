SELECT folder, source_order, source_used, nullif(listing_id, '') AS listing_id, nullif(title, '') AS title,
    nullif(description, '') AS description, nullif(town, '') AS town,
    if(isnan(price_egp), NULL, price_egp) AS price_egp, if(isnan(area_value), NULL, area_value) AS area_value,
    if(isnan(lat), NULL, lat) AS lat, nullif(bedrooms, '') AS bedrooms, images_count, is_premium,
    regexp_replace(nullif(agent_id, ''), '\.0$', '') AS agent_id, nullif(scraped_at, '') AS scraped_at
FROM (
    SELECT 'raw_only' AS folder, 'raw' AS source_used, * FROM raw_listings
    UNION ALL SELECT 'both', 'deduplicated', * FROM canonical_adverts
)
