WITH tokens AS (
    SELECT *, lower(regexp_replace(COLUMNS('^(bedrooms|bathrooms)$'),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS "\1_token"
    FROM raw_listings JOIN listing_age USING (source_order)
), counts AS (
    SELECT count(*) AS "rows",
        count(*) FILTER (listing_type = 'project_recommendation') AS placeholder_rows,
        count(*) FILTER (price_egp <= 0) AS nonpositive_price,
        count(*) FILTER (area_value <= 0) AS nonpositive_area,
        count(*) FILTER (bedrooms_token = 'studio') AS bedrooms_studio,
        count(*) FILTER (bathrooms_token = 'none') AS bathrooms_none,
        count(*) FILTER (bedrooms_token = '7+') AS bedrooms_7plus,
        count(*) FILTER (bathrooms_token = '7+') AS bathrooms_7plus,
        count(*) FILTER (detail_url <> '' AND (regexp_matches(detail_url, '[\s\v\x85\pZ]')
            OR NOT regexp_matches(lower(detail_url), '^https?://[^/?#]'))) AS malformed_urls,
        count(*) FILTER (listed_time IS NULL) AS invalid_listed_date,
        count(*) FILTER (scraped_time IS NULL) AS invalid_scraped_at
    FROM tokens
)
SELECT metric, records FROM counts UNPIVOT (records FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'missing_' || column_name, count(*) - count(cell) FROM advert_cells
WHERE column_name IN ('price_egp', 'area_value', 'property_type', 'bedrooms', 'bathrooms', 'district', 'subdistrict',
    'completion_status', 'payment_method', 'furnished')
GROUP BY column_name
