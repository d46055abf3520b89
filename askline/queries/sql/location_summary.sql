SELECT market_region, town, count(*) AS listings, median(price_egp) AS median_price, avg(price_egp) AS mean_price,
    median(price_per_sqm) AS median_price_per_sqm, median(area_sqm) AS median_area,
    count(DISTINCT property_type) AS type_count,
    row_number() OVER (ORDER BY listings DESC, median_price_per_sqm DESC, market_region, town) AS list_rank
FROM clean_sale_listings GROUP BY market_region, town
