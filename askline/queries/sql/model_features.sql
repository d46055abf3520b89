SELECT source_order, area_sqm, bedrooms_num, bathrooms_num, c.lat, c.lon, images_count, listing_age_days,
    CAST(len([item FOR item IN string_split(coalesce(amenities, ''), '|')
        IF regexp_matches(item, '[^\s\v\x85\pZ]')]) AS INT) AS amenities_count,
    bedrooms_num / area_sqm * 100 AS bedrooms_per_100_sqm, bathrooms_num / area_sqm * 100 AS bathrooms_per_100_sqm,
    if(is_premium, 1, 0) AS is_premium, if(is_featured, 1, 0) AS is_featured, if(has_view_360, 1, 0) AS has_view_360,
    market_region, c.town, c.district, c.submarket_or_compound, c.property_type, c.completion_status,
    c.payment_method, c.furnished, c.listing_level, new_city_indicator, compound_status,
    ln(c.price_egp) AS log_price, ln(price_per_sqm) AS log_price_per_sqm
FROM clean_sale_listings c JOIN raw_listings USING (source_order)
JOIN listing_age USING (source_order) JOIN location_labels USING (source_order)
