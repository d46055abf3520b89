"""Reference DuckDB SQL that defines the expected results of some corpus queries. Not designed to scale."""

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

# The ``source_mix`` columns that do not depend on sampling. Each iteration caps the sources that exceed their limit.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source,
        sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight,
        1.5::DOUBLE * sum(sum(size)) OVER () AS budget
    FROM sized
    GROUP BY source
), rates(per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (max(budget) - sum(if(weight * per_weight > 2 * source_size, 2 * source_size, 0)))
        / sum(if(weight * per_weight > 2 * source_size, 0, weight))
    FROM sources, rates
    GROUP BY per_weight
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(per_weight) FROM rates), 2 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# The ``language_model_scores`` columns derived from unigram counts. Requires ``crc32`` on the connection.
UNIGRAM_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    -- A space stands for the end of a text, since no word can hold one.
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM lowered
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(uses)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

# Brute-force equivalent of ``benchmark_matches``: scores every document that shares a term with an item.
BM25_RANKING_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, 0 AS row_no, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, row_number() OVER (), text FROM documents
), counts AS MATERIALIZED (
    SELECT is_item, id, row_no, term, count(*) AS tf
    FROM (
        SELECT is_item, id, row_no, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, row_no, term, tf,
        sum(tf) OVER (PARTITION BY row_no) AS length,
        count(*) OVER (PARTITION BY term) AS holders,
        count(DISTINCT row_no) OVER () AS documents,
        sum(tf) OVER () AS all_terms
    FROM counts
    WHERE NOT is_item
), scores AS (
    SELECT items.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * holders + 1)))::BIGINT
            * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (10 + 90 * length * documents // all_terms)))
    )::BIGINT AS score
    FROM counts AS items JOIN postings USING (term)
    WHERE is_item
    GROUP BY items.id, doc_id, postings.row_no
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
