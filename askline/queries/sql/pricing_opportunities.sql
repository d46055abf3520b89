SELECT source_order, listing_id, property_type, market_region, town, district, submarket_or_compound, area_sqm,
    bedrooms_num, bathrooms_num, price_egp, predicted_fair_price, lower_fair_price, upper_fair_price,
    actual_vs_fair_pct, pricing_status, model_confidence, detail_url, title,
    abs(actual_vs_fair_pct) AS opportunity_magnitude
FROM scored_listings WHERE pricing_status <> 'Fairly priced'
