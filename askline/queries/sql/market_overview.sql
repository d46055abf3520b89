WITH large_towns AS (SELECT * FROM location_summary WHERE listings >= 50)
SELECT count(*) AS listings, median(price_egp) AS median_price, avg(price_egp) AS mean_price,
    median(price_per_sqm) AS median_price_per_sqm, median(area_sqm) AS median_area, count(DISTINCT town) AS towns,
    count(*) FILTER (submarket_or_compound <> 'Unknown') AS named_submarket_listings,
    avg(if(market_tier = 'Luxury', 1, 0)) AS luxury_share,
    (SELECT first(t.town ORDER BY t.median_price_per_sqm DESC, t.town) FROM large_towns t) AS top_town,
    (SELECT max(t.median_price_per_sqm) FROM large_towns t) AS top_town_price_per_sqm,
    (SELECT t.property_type FROM property_type_summary t WHERE list_rank = 1) AS top_type,
    (SELECT max(t.median_price_per_sqm) FROM property_type_summary t) AS top_type_price_per_sqm
FROM tiered_listings
