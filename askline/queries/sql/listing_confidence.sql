SELECT source_order, coalesce(records, 0) AS model_support_count,
    if(area_sqm BETWEEN low['area_sqm'] AND high['area_sqm'], 0, 1)
        + if(bedrooms_num BETWEEN low['bedrooms_num'] AND high['bedrooms_num'], 0, 1)
        + if(bathrooms_num BETWEEN low['bathrooms_num'] AND high['bathrooms_num'], 0, 1) AS out_of_distribution_flags,
    CASE WHEN records >= 100 AND out_of_distribution_flags = 0 THEN 'High'
        WHEN records >= 30 AND out_of_distribution_flags <= 1 THEN 'Medium' ELSE 'Low' END AS model_confidence
FROM clean_sale_listings JOIN central_ranges ON true
LEFT JOIN training_profile ON kind = 'support' AND entry = town AND level_name = property_type
