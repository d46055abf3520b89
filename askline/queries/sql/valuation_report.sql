SELECT subject_id, 0 AS line_no, 'Subject Property' AS row_type,
    'Valuation for ' || property_type || ' in ' || district || ', ' || town AS title, predicted_price AS price,
    area_sqm, bedrooms_num, bathrooms_num, town, district, submarket_or_compound, 1e0 AS similarity_score,
    '' AS detail_url
FROM complete_subjects JOIN subject_price_and_tier USING (subject_id)
UNION ALL
SELECT subject_id, CAST(list_rank AS INT), 'Comparable Listing', title, price_egp, area_sqm, bedrooms_num,
    bathrooms_num, town, district, submarket_or_compound, similarity_score, detail_url
FROM comparable_listings
