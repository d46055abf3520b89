WITH states AS (
    SELECT true AS earlier, outcome, cleaned FROM ranked_sightings WHERE origin = 'raw'
    QUALIFY staleness = min(staleness) OVER (PARTITION BY listing_id)
    UNION ALL SELECT false, outcome, cleaned FROM ranked_sightings WHERE staleness = 1
)
SELECT cleaned.market_region AS market_region, cleaned.town AS town,
    count(*) FILTER (earlier) AS listings_before, count(*) FILTER (NOT earlier) AS listings,
    median(cleaned.price_per_sqm) FILTER (earlier) AS median_price_per_sqm_before,
    median(cleaned.price_per_sqm) FILTER (NOT earlier) AS median_price_per_sqm,
    median(cleaned.price_egp) FILTER (NOT earlier) AS median_price,
    median_price_per_sqm / median_price_per_sqm_before AS price_ratio
FROM states WHERE outcome = 'kept' GROUP BY 1, 2
