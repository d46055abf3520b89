SELECT rescrape_id, listing_id, outcome, cleaned.market_region, cleaned.town, cleaned.submarket_or_compound,
    cleaned.property_type, cleaned.price_egp, cleaned.area_sqm, cleaned.area_recovery_source, cleaned.price_per_sqm,
    cleaned.bedrooms_num, cleaned.bathrooms_num
FROM assessed_rescrapes
