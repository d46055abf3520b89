SELECT feature AS dimension,
    CASE WHEN feature = 'town' THEN market_region WHEN feature IN ('district', 'submarket_or_compound') THEN town
        ELSE '' END AS parent_name,
    level_name, count(*) AS listings,
    row_number() OVER (PARTITION BY dimension, parent_name ORDER BY level_name) AS list_rank
FROM feature_values JOIN clean_sale_listings USING (source_order)
WHERE categorical AND feature NOT IN ('new_city_indicator', 'compound_status')
GROUP BY dimension, parent_name, level_name
