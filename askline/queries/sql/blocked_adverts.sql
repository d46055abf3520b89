-- The real adverts with their block, their normalised texts and their rank as the one to keep.
WITH filled AS (
    SELECT source_order, count(cell) AS filled_cells,
        list(if(column_name = 'agent_id', nullif(regexp_replace(cell, '\.0$', ''), ''), cell) ORDER BY column_no)
            FILTER (column_name IN ('category', 'property_type', 'location_full', 'bedrooms', 'bathrooms', 'area_value',
                'price_egp', 'agent_id', 'furnished', 'payment_method')) AS core
    FROM advert_cells GROUP BY source_order
)
SELECT source_order, listing_id, reference,
    min(source_order) OVER (PARTITION BY core) AS block_id, count(*) OVER (PARTITION BY core) AS block_size,
    trim(regexp_replace(lower(coalesce(COLUMNS('^(title|description)$'), '')), '[^\pL\pN]+', ' ', 'g')) AS "\1_text",
    row_number() OVER (ORDER BY listed_time DESC NULLS LAST, filled_cells DESC, images_count DESC NULLS LAST,
        scraped_time DESC NULLS LAST, source_order) AS preference
FROM raw_listings JOIN filled USING (source_order) JOIN listing_age USING (source_order)
WHERE listing_type IS DISTINCT FROM 'project_recommendation'
