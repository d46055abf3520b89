WITH estimated AS (
    SELECT s.*, coalesce(segment.final_fit, kind.final_fit, whole.final_fit) AS p
    FROM stream_clean_listings s
    LEFT JOIN baseline_medians segment ON segment.property_type = s.property_type AND segment.town = s.town
    LEFT JOIN baseline_medians kind ON kind.property_type = s.property_type AND kind.town IS NULL
    JOIN baseline_medians whole ON whole.property_type IS NULL
    WHERE outcome = 'kept'
)
SELECT rescrape_id, listing_id, town, property_type, price_egp, exp(p) AS predicted_fair_price,
    exp(p + q05) AS lower_fair_price, exp(p + q95) AS upper_fair_price,
    exp(p) / area_sqm AS predicted_fair_price_per_sqm,
    if(abs(price_egp / exp(p) - 1) <= 1e-9, 0, (price_egp - exp(p)) / exp(p)) AS actual_vs_fair_pct,
    CASE WHEN price_egp < lower_fair_price * (1 - 1e-9) THEN 'Underpriced'
        WHEN price_egp > upper_fair_price * (1 + 1e-9) THEN 'Overpriced' ELSE 'Fairly priced' END AS pricing_status,
    coalesce(records, 0) AS model_support_count,
    if(area_sqm BETWEEN low['area_sqm'] AND high['area_sqm'], 0, 1)
        + if(bedrooms_num BETWEEN low['bedrooms_num'] AND high['bedrooms_num'], 0, 1)
        + if(bathrooms_num BETWEEN low['bathrooms_num'] AND high['bathrooms_num'], 0, 1) AS out_of_distribution_flags,
    CASE WHEN records >= 100 AND out_of_distribution_flags = 0 THEN 'High'
        WHEN records >= 30 AND out_of_distribution_flags <= 1 THEN 'Medium' ELSE 'Low' END AS model_confidence
FROM estimated JOIN calibrate_interval ON true JOIN central_ranges ON true
LEFT JOIN training_profile ON kind = 'support' AND entry = town AND level_name = property_type
