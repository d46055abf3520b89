WITH known AS (SELECT source_order FROM balanced_group_split WHERE data_split <> 'test')
SELECT 'range' AS kind, feature AS entry, '' AS level_name, count(v.level_name) AS records,
    quantile_cont(try_cast(v.level_name AS DOUBLE), 0.01) AS q01,
    quantile_cont(try_cast(v.level_name AS DOUBLE), 0.99) AS q99
FROM feature_values v JOIN known USING (source_order)
WHERE feature IN ('area_sqm', 'bedrooms_num', 'bathrooms_num') GROUP BY feature
UNION ALL
SELECT 'level', feature, level_name, count(*), NULL, NULL
FROM feature_values JOIN known USING (source_order) WHERE categorical GROUP BY feature, level_name
UNION ALL
SELECT 'support', town, property_type, count(*), NULL, NULL
FROM model_features JOIN known USING (source_order) GROUP BY town, property_type
