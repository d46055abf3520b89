WITH measured AS (
    SELECT source_order, measure, x
    FROM (SELECT * FROM clean_sale_listings JOIN listing_age USING (source_order))
    UNPIVOT INCLUDE NULLS (x FOR measure IN (price_egp, area_sqm, bedrooms_num, bathrooms_num, listing_age_days))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS records,
    if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM measured a JOIN measured b USING (source_order) GROUP BY ALL
