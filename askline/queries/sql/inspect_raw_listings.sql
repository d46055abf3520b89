WITH seen AS (
    SELECT column_name, column_no, column_type = 'VARCHAR' AS is_text, cell,
        count(*) AS records, min(source_order) AS first_seen
    FROM advert_cells GROUP BY ALL
)
SELECT column_name, column_no,
    CAST(sum(if(cell IS NULL, records, 0)) AS BIGINT) AS missing_count,
    100 * missing_count / sum(records) AS missing_pct,
    count(cell) AS unique_count,
    count(cell) <= 1 AS is_constant,
    CASE WHEN is_text THEN CAST(coalesce(max(length(cell)), 0) AS INT) END AS max_length,
    CASE WHEN is_text AND NOT regexp_matches(column_name, '^(agent|broker|contact)_')
        THEN array_to_string((list(cell ORDER BY first_seen) FILTER (cell IS NOT NULL))[1:3], ' | ') END AS examples
FROM seen GROUP BY column_name, column_no, is_text
