SELECT feature, count(*) - count(level_name) AS missing_rows, missing_rows / count(*) AS missing_share,
    row_number() OVER (ORDER BY missing_rows DESC, feature) AS list_rank
FROM feature_values GROUP BY feature
