SELECT filter_id, area_min, area_max, price_min, price_max, count(source_order) AS listings,
    median(price_egp) AS median_price, median(price_per_sqm) AS median_price_per_sqm, median(area_sqm) AS median_area
FROM bounded_views LEFT JOIN view_matches USING (filter_id) GROUP BY ALL
