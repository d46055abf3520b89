WITH families AS (
    SELECT 'exact' AS match_rule, count(*) AS adverts FROM remove_reposts WHERE outcome <> 'placeholder'
    GROUP BY canonical_source_order HAVING count(*) > 1
    UNION ALL SELECT match_rule, component_size FROM repost_components WHERE is_canonical
    UNION ALL SELECT 'broad', block_size FROM repost_candidate_blocks WHERE source_order = block_id
    UNION ALL SELECT unnest(['exact', 'strong', 'balanced', 'broad']), NULL
)
SELECT match_rule, count(adverts) AS components, CAST(coalesce(sum(adverts), 0) AS BIGINT) AS rows_involved,
    rows_involved - components AS extra_rows, 100 * extra_rows / (SELECT count(*) FROM blocked_adverts) AS extra_percent
FROM families GROUP BY match_rule
