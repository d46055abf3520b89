SELECT min_listings, row_number() OVER (
        PARTITION BY min_listings ORDER BY median_price_per_sqm DESC, listings DESC, market_region, town) AS list_rank,
    market_region, town, listings, median_price, median_price_per_sqm
FROM (SELECT * EXCLUDE (list_rank) FROM location_summary)
JOIN (VALUES (50), (30)) AS sizes(min_listings) ON listings >= min_listings
QUALIFY list_rank <= 15
