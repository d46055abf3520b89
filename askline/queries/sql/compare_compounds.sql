WITH chosen AS (
    SELECT DISTINCT filter_id, unnest(coalesce(compounds,
        (SELECT list(f.submarket_or_compound) FROM frequent_compounds f WHERE list_rank <= 3))) AS submarket_or_compound
    FROM dashboard_filters
)
SELECT filter_id, submarket_or_compound, count(*) AS listings, median(price_egp) AS median_price,
    median(price_per_sqm) AS median_price_per_sqm, count(DISTINCT property_type) AS type_count,
    avg(if(market_tier = 'Luxury', 1, 0)) AS luxury_share, median(predicted_fair_price) AS median_fair_price,
    row_number() OVER (
        PARTITION BY filter_id ORDER BY median_price_per_sqm DESC, submarket_or_compound) = 1 AS is_leader
FROM chosen JOIN scored_listings USING (submarket_or_compound)
WHERE submarket_or_compound <> 'Unknown' GROUP BY filter_id, submarket_or_compound
