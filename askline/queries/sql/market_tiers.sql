WITH placed AS (
    SELECT source_order, price_per_sqm,
        (rank() OVER everywhere + count(*) OVER everywhere) / 2 / count(*) OVER () AS global_ppsqm_percentile,
        if(count(*) OVER (PARTITION BY town, property_type) >= 30,
            (rank() OVER in_town + count(*) OVER in_town) / 2 / count(*) OVER (PARTITION BY town, property_type),
            (rank() OVER in_region + count(*) OVER in_region) / 2
                / count(*) OVER (PARTITION BY market_region, property_type)) AS segment_ppsqm_percentile
    FROM clean_sale_listings
    WINDOW everywhere AS (ORDER BY price_per_sqm),
        in_town AS (PARTITION BY town, property_type ORDER BY price_per_sqm),
        in_region AS (PARTITION BY market_region, property_type ORDER BY price_per_sqm)
)
SELECT *, 0.6e0 * global_ppsqm_percentile + 0.4e0 * segment_ppsqm_percentile AS tier_score,
    CASE WHEN tier_score <= 0.25 THEN 'Affordable' WHEN tier_score <= 0.5 THEN 'Mid-market'
        WHEN tier_score <= 0.75 THEN 'Upper-mid' ELSE 'Luxury' END AS market_tier
FROM placed
