WITH uses AS (
    SELECT column_name AS key_name, count(*) AS records
    FROM (
        SELECT column_name, if(column_name = 'internal_id', regexp_replace(cell, '\.0$', ''), cell) AS key_value
        FROM advert_cells
    )
    WHERE key_value <> '' GROUP BY column_name, key_value
    UNION ALL
    SELECT 'whole_row', records
    FROM (SELECT * EXCLUDE (source_order), count(*) AS records FROM raw_listings GROUP BY ALL)
)
SELECT key_name, count(records) AS repeated_values, CAST(coalesce(sum(records), 0) AS BIGINT) AS rows_involved,
    rows_involved - repeated_values AS extra_rows
FROM unnest(['listing_id', 'internal_id', 'detail_url', 'reference', 'whole_row']) AS wanted(key_name)
LEFT JOIN (SELECT * FROM uses WHERE records > 1) USING (key_name)
GROUP BY key_name
