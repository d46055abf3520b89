WITH estimated AS (
    SELECT s.*, coalesce(segment.final_fit, kind.final_fit, whole.final_fit) AS p
    FROM placed_subjects s
    LEFT JOIN baseline_medians segment ON segment.property_type = s.property_type AND segment.town = s.town
    LEFT JOIN baseline_medians kind ON kind.property_type = s.property_type AND kind.town IS NULL
    JOIN baseline_medians whole ON whole.property_type IS NULL
), compared AS (
    SELECT subject_id, p, s.area_sqm, if(c.price_per_sqm <= exp(p) / s.area_sqm * (1 + 1e-9), 1, 0) AS cheaper,
        c.property_type = s.property_type AND CASE WHEN segment_size >= 30 THEN c.town = s.town
            ELSE coalesce(c.market_region = home_region, true) END AS peer
    FROM estimated s JOIN clean_sale_listings c ON true
)
SELECT subject_id, p AS predicted_log_price, exp(p) AS predicted_price, exp(p + q05) AS lower_price,
    exp(p + q95) AS upper_price, exp(p) / area_sqm AS predicted_price_per_sqm,
    0.6e0 * avg(cheaper) + 0.4e0 * coalesce(avg(cheaper) FILTER (peer), avg(cheaper)) AS tier_score,
    CASE WHEN tier_score <= 0.25 THEN 'Affordable' WHEN tier_score <= 0.5 THEN 'Mid-market'
        WHEN tier_score <= 0.75 THEN 'Upper-mid' ELSE 'Luxury' END AS market_tier
FROM compared JOIN calibrate_interval ON true GROUP BY subject_id, p, area_sqm, q05, q95
