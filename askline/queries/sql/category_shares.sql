WITH levels AS (
    SELECT dimension, level_name, 1 AS weight
    FROM (SELECT market_region, market_tier, pricing_status FROM scored_listings)
    UNPIVOT (level_name FOR dimension IN (market_region, market_tier, pricing_status))
    UNION ALL SELECT 'market_tier', unnest(['Affordable', 'Mid-market', 'Upper-mid', 'Luxury']), 0
    UNION ALL SELECT 'pricing_status', unnest(['Underpriced', 'Fairly priced', 'Overpriced']), 0
)
SELECT dimension, level_name, CAST(sum(weight) AS BIGINT) AS listings,
    listings / (SELECT count(*) FROM scored_listings) AS "share"
FROM levels GROUP BY dimension, level_name
