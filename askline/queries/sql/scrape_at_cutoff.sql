-- Each listing's latest state as it was known when the model is retrained, laid out like a scrape.
SELECT row_number() OVER (ORDER BY listing_id) AS source_order, * EXCLUDE (received_at, staleness)
FROM (
    SELECT * FROM whole_sightings WHERE received_at IS NULL OR epoch(received_at) < epoch(TIMESTAMP '2025-10-15')
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY staleness) = 1
)
