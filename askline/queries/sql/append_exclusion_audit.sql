WITH arrivals AS (
    SELECT DISTINCT rescrape_id, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS run_date FROM listing_rescrapes
)
SELECT 'raw' AS origin, source_order AS origin_id, listing_id, CAST(NULL AS DATE) AS run_date, exclusion_reason
FROM exclusion_audit
UNION ALL
SELECT 'rescrape', rescrape_id, listing_id, run_date, outcome
FROM assessed_rescrapes JOIN arrivals USING (rescrape_id) ANTI JOIN exclusion_audit USING (listing_id)
WHERE outcome <> 'kept' AND listing_id <> ''
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY run_date, rescrape_id) = 1
