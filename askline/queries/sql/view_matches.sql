-- Each saved view with every listing that passes it.
SELECT filter_id, listing.* FROM bounded_views JOIN tiered_listings listing
    ON area_sqm BETWEEN area_min AND area_max AND price_egp BETWEEN price_min AND price_max
WHERE (coalesce(len(regions), 0) = 0 OR list_contains(regions, market_region))
    AND (coalesce(len(towns), 0) = 0 OR list_contains(towns, town))
    AND (coalesce(len(property_types), 0) = 0 OR list_contains(property_types, property_type))
    AND (coalesce(len(tiers), 0) = 0 OR list_contains(tiers, market_tier))
