SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY price_egp DESC, source_order) AS list_rank,
    source_order, title, market_region, town, district, property_type, area_sqm, price_egp, price_per_sqm,
    market_tier, model_confidence
FROM view_matches JOIN listing_confidence USING (source_order) QUALIFY list_rank <= 200
