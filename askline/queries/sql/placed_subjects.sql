-- The completed subjects with their town's most frequent region and the size of their segment.
SELECT s.*,
    (SELECT c.market_region FROM clean_sale_listings c WHERE c.town = s.town
        GROUP BY c.market_region ORDER BY count(*) DESC, c.market_region LIMIT 1) AS home_region,
    (SELECT count(*) FROM clean_sale_listings c
        WHERE c.town = s.town AND c.property_type = s.property_type) AS segment_size
FROM complete_subjects s
