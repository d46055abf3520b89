SELECT town, submarket_or_compound, count(*) AS listings, median(price_egp) AS median_price,
    median(price_per_sqm) AS median_price_per_sqm, count(DISTINCT property_type) AS type_count,
    row_number() OVER (ORDER BY listings DESC, town, submarket_or_compound) AS list_rank
FROM clean_sale_listings GROUP BY town, submarket_or_compound
