WITH published AS (
    SELECT if(outcome = 'kept', 'deduplicated_listings', 'repost_audit') AS output_name, source_order
    FROM remove_reposts
    UNION ALL SELECT 'exclusion_audit', source_order FROM exclusion_audit JOIN canonical_adverts USING (source_order)
    UNION ALL SELECT unnest(['cleaned_listings', 'market_mart']), source_order FROM market_run_with_baseline
    UNION ALL SELECT 'test_predictions', source_order FROM market_run_with_baseline WHERE data_split = 'test'
    UNION ALL SELECT 'opportunities', source_order FROM market_run_with_baseline WHERE pricing_status <> 'Fairly priced'
)
SELECT output_name, count(*) AS records, count(DISTINCT source_order) AS distinct_records,
    coalesce(sum(price_egp) FILTER (price_egp > 0 AND NOT isnan(price_egp)), 0) AS total_price
FROM published JOIN raw_listings USING (source_order) GROUP BY output_name
