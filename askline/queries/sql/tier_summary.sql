SELECT market_tier, CAST(list_rank AS BIGINT) AS list_rank, listings, median_price, median_price_per_sqm, median_area,
    listings / sum(listings) OVER () AS "share"
FROM (VALUES ('Affordable', 1), ('Mid-market', 2), ('Upper-mid', 3), ('Luxury', 4)) AS tiers(market_tier, list_rank)
LEFT JOIN (
    SELECT market_tier, count(*) AS listings, median(price_egp) AS median_price,
        median(price_per_sqm) AS median_price_per_sqm, median(area_sqm) AS median_area
    FROM tiered_listings GROUP BY market_tier
) USING (market_tier)
