-- Every advert with its scrape time, its outcome, and its cleaned values if it is kept.
SELECT source_order, a.listing_id, scraped_time, category, a.property_type, a.town, a.title, a.price_egp, area_value,
    a.furnished, coalesce(exclusion_reason, 'kept') AS outcome, cleaned
FROM screened_adverts a JOIN listing_age USING (source_order) LEFT JOIN clean_sale_listings cleaned USING (source_order)
