-- The market with its features and tiers.
SELECT source_order, listing_id, f.market_region, f.town, f.district, f.submarket_or_compound, f.property_type,
    f.completion_status, f.payment_method, f.furnished, f.listing_level, f.new_city_indicator, f.compound_status,
    f.area_sqm, f.bedrooms_num, f.bathrooms_num, f.lat, f.lon, images_count, listing_age_days, amenities_count,
    bedrooms_per_100_sqm, bathrooms_per_100_sqm, is_premium, is_featured, has_view_360, price_egp, price_per_sqm,
    log_price, area_original, area_recovery_source, split_group, tier_score, market_tier, luxury_location_indicator
FROM model_features f JOIN top_quartile_towns USING (town)
JOIN tiered_listings USING (source_order) JOIN location_labels USING (source_order)
