SELECT source_order, listing_id, if(row_number() OVER copies = 1, 'kept', 'repost') AS outcome,
    first_value(source_order) OVER copies AS canonical_source_order,
    first_value(listing_id) OVER copies AS canonical_listing_id
FROM blocked_adverts WINDOW copies AS (PARTITION BY block_id, title_text, description_text ORDER BY preference)
UNION ALL
SELECT source_order, listing_id, 'placeholder', NULL, NULL
FROM raw_listings WHERE listing_type = 'project_recommendation'
