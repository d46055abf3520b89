SELECT listing_id, origin, origin_id, scraped_time, sightings, category, property_type, town, title, price_egp,
    area_value, furnished
FROM ranked_sightings WHERE staleness = 1
