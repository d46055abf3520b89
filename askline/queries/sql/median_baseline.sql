SELECT source_order, data_split,
    coalesce(segment.train_fit, kind.train_fit, whole.train_fit) AS train_fit_log_price,
    coalesce(segment.final_fit, kind.final_fit, whole.final_fit) AS final_fit_log_price,
    CASE WHEN segment.final_fit IS NOT NULL THEN 'town_type' WHEN kind.final_fit IS NOT NULL THEN 'type'
        ELSE 'global' END AS final_fit_level
FROM clean_sale_listings c JOIN balanced_group_split USING (source_order)
JOIN baseline_medians segment ON segment.property_type = c.property_type AND segment.town = c.town
JOIN baseline_medians kind ON kind.property_type = c.property_type AND kind.town IS NULL
JOIN baseline_medians whole ON whole.property_type IS NULL
