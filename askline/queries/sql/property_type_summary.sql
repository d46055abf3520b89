SELECT property_type, count(*) AS listings, median(price_egp) AS median_price, avg(price_egp) AS mean_price,
    median(price_per_sqm) AS median_price_per_sqm, median(area_sqm) AS median_area,
    row_number() OVER (ORDER BY median_price_per_sqm DESC, property_type) AS list_rank
FROM clean_sale_listings GROUP BY property_type
