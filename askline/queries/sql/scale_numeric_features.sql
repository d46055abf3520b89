WITH numbers AS (
    SELECT source_order, data_split, feature, try_cast(level_name AS DOUBLE) AS x
    FROM feature_values JOIN balanced_group_split USING (source_order) WHERE NOT categorical
), centres AS (
    SELECT feature, coalesce(median(x) FILTER (data_split = 'train'), 0) AS centre FROM numbers GROUP BY feature
), scales AS (
    SELECT feature, centre, quantile_cont(coalesce(x, centre), [0.25, 0.75]) FILTER (data_split = 'train') AS quartiles
    FROM numbers JOIN centres USING (feature) GROUP BY feature, centre
), scaled AS (
    SELECT source_order, data_split, feature,
        (coalesce(x, centre) - centre) / coalesce(nullif(quartiles[2] - quartiles[1], 0), 1) AS x
    FROM numbers JOIN scales USING (feature)
)
SELECT * FROM scaled PIVOT (max(x) FOR feature IN ('area_sqm', 'bedrooms_num', 'bathrooms_num', 'lat', 'lon',
    'images_count', 'listing_age_days', 'amenities_count', 'bedrooms_per_100_sqm', 'bathrooms_per_100_sqm',
    'is_premium', 'is_featured', 'has_view_360'))
