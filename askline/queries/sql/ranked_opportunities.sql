SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY round(opportunity_magnitude, 9) DESC, source_order) AS list_rank,
    source_order, title, town, district, property_type, area_sqm, price_egp, predicted_fair_price,
    actual_vs_fair_pct, opportunity_magnitude, pricing_status, model_confidence
FROM dashboard_filters JOIN pricing_opportunities
    ON list_contains(coalesce(statuses, ['Underpriced', 'Overpriced']), pricing_status)
    AND list_contains(coalesce(confidences, ['High', 'Medium']), model_confidence)
    AND (coalesce(len(property_types), 0) = 0 OR list_contains(property_types, property_type))
QUALIFY list_rank <= 500
