-- In place of raw_listings: canonical_adverts
SELECT source_order, a.listing_id, detail_url, a.property_type, market_region, a.town, a.district,
    submarket_or_compound, a.lat, a.lon, bedrooms_num, bathrooms_num, area_sqm, area_original, area_recovery_source,
    a.price_egp, price_per_sqm, a.furnished, a.payment_method, a.completion_status, a.listing_level, listed_date,
    listing_age_days, amenities_count, a.images_count, a.is_premium, a.is_featured, a.has_view_360,
    new_city_indicator, compound_status, luxury_location_indicator, market_tier, tier_score, data_split, split_group,
    title, predicted_fair_price, lower_fair_price, upper_fair_price, predicted_fair_price_per_sqm,
    actual_vs_fair_pct, pricing_status, model_support_count, out_of_distribution_flags, model_confidence
FROM analytical_listings a JOIN raw_listings USING (source_order)
JOIN score_listings USING (source_order) JOIN listing_confidence USING (source_order)
