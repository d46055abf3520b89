WITH pool AS (
    SELECT * REPLACE (coalesce(bedrooms_num, median(bedrooms_num) OVER ()) AS bedrooms_num,
        coalesce(bathrooms_num, median(bathrooms_num) OVER ()) AS bathrooms_num)
    FROM tiered_listings
), measured AS (
    SELECT subject_id, source_order, abs(c.area_sqm - s.area_sqm) / s.area_sqm
        + 0.25e0 * abs(c.bedrooms_num - s.bedrooms_num) + 0.2e0 * abs(c.bathrooms_num - s.bathrooms_num)
        + if(c.furnished = s.furnished, 0, 0.15e0) + if(c.payment_method = s.payment_method, 0, 0.15e0) AS distance,
        row_number() OVER (PARTITION BY subject_id ORDER BY round(distance, 9), source_order) AS list_rank
    FROM placed_subjects s JOIN pool c USING (property_type)
    WHERE CASE WHEN segment_size >= 8 THEN c.town = s.town ELSE coalesce(c.market_region = home_region, true) END
    QUALIFY list_rank <= 8
)
SELECT subject_id, list_rank, source_order, 1 / (1 + distance) AS similarity_score, title, town, district,
    submarket_or_compound, property_type, area_sqm, bedrooms_num, bathrooms_num, price_egp, price_per_sqm,
    market_tier, detail_url, lat, lon
FROM measured JOIN pool USING (source_order)
