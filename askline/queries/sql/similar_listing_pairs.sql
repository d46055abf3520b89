-- DuckDB counts edits in bytes, so each block's characters are first mapped onto ASCII.
WITH alphabets AS (
    SELECT block_id,
        array_to_string(list_distinct(string_split(string_agg(title_text || description_text, ''), '')), '') AS alphabet
    FROM blocked_adverts WHERE block_size > 1 GROUP BY block_id
), narrowed AS (
    SELECT source_order, block_id, reference, translate(COLUMNS('_text$'), alphabet,
        array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], ''))
    FROM blocked_adverts JOIN alphabets USING (block_id)
), scored AS (
    SELECT a.source_order AS left_order, b.source_order AS right_order,
        100 * (1 - levenshtein(a.title_text, b.title_text)
            / greatest(length(a.title_text), length(b.title_text), 1)) AS t,
        100 * (1 - levenshtein(a.description_text, b.description_text)
            / greatest(length(a.description_text), length(b.description_text), 1)) AS d,
        a.reference = b.reference AND length(a.reference) >= 5 AND regexp_matches(a.reference, '\d') AS coded
    FROM narrowed a JOIN narrowed b ON a.block_id = b.block_id AND a.source_order < b.source_order
)
SELECT left_order, right_order, t AS title_similarity, d AS description_similarity, CASE
    WHEN t = 100 AND d = 100 THEN 'exact'
    WHEN (t = 100 AND d >= 90) OR (d = 100 AND t >= 90) OR (t >= 95 AND d >= 95) OR (coded AND t >= 80 AND d >= 80)
        THEN 'strong'
    WHEN (t = 100 AND d >= 80) OR (d = 100 AND t >= 80) OR (t >= 90 AND d >= 90) OR (coded AND (t >= 70 OR d >= 70))
        THEN 'balanced'
END AS match_rule
FROM scored WHERE match_rule IS NOT NULL
