SELECT column_name, min(CAST(cell AS DOUBLE)) AS min_number, max(CAST(cell AS DOUBLE)) AS max_number,
    CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time, count(cell) AS nonmissing
FROM advert_cells WHERE column_type IN ('DOUBLE', 'INTEGER') GROUP BY column_name
UNION ALL
SELECT 'listed_date', NULL, NULL, min(listed_time), max(listed_time), count(listed_time) FROM listing_age
UNION ALL
SELECT 'scraped_at', NULL, NULL, min(scraped_time), max(scraped_time), count(scraped_time) FROM listing_age
