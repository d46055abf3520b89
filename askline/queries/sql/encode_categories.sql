WITH seen AS (
    SELECT feature, level_name, count(*) >= 20 AS frequent
    FROM feature_values JOIN balanced_group_split USING (source_order)
    WHERE categorical AND data_split = 'train' GROUP BY ALL
), codes AS (
    SELECT feature, level_name, row_number() OVER (PARTITION BY feature ORDER BY level_name) - 1 AS ordinal,
        if(frequent, row_number() OVER (PARTITION BY feature, frequent ORDER BY level_name) - 1,
            count(*) FILTER (frequent) OVER (PARTITION BY feature)) AS one_hot
    FROM seen
)
SELECT source_order, feature, level_name, CAST(coalesce(ordinal, -1) AS INT) AS ordinal_index,
    CAST(one_hot AS INT) AS one_hot_index
FROM feature_values LEFT JOIN codes USING (feature, level_name) WHERE categorical
