WITH RECURSIVE links AS MATERIALIZED (
    SELECT rules.match_rule, unnest([left_order, right_order]) AS here, unnest([right_order, left_order]) AS there
    FROM similar_listing_pairs pair JOIN (VALUES ('strong'), ('balanced')) AS rules(match_rule)
        ON rules.match_rule = 'balanced' OR pair.match_rule <> 'balanced'
), reach AS (
    SELECT match_rule, here AS source_order, here FROM links
    UNION
    SELECT match_rule, source_order, there FROM reach JOIN links USING (match_rule, here)
)
SELECT match_rule, reach.source_order, own.listing_id, min(here) AS component_id, count(*) AS component_size,
    arg_min(here, other.preference) AS canonical_source_order,
    canonical_source_order = reach.source_order AS is_canonical
FROM reach JOIN blocked_adverts own ON own.source_order = reach.source_order
JOIN blocked_adverts other ON other.source_order = here
GROUP BY match_rule, reach.source_order, own.listing_id
