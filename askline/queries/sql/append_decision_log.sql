WITH proposed(decision_id, affected_records) AS (VALUES
    ('D008', '0'),
    ('D009', (SELECT CAST(count(*) AS VARCHAR) FROM exclusion_audit)),
    ('D010', (SELECT CAST(count(*) AS VARCHAR) FROM screened_adverts WHERE area_recovered)),
    ('D011', 'See exclusion summary'),
    ('D012', 'All model rows'),
    ('D013', 'All analytical rows'),
    ('D014', 'All analytical rows'),
    ('D015', 'All analytical rows'),
    ('D016', (SELECT CAST(count(*) AS VARCHAR) FROM balanced_group_split WHERE data_split <> 'test')),
    ('D017', (SELECT CAST(count(*) AS VARCHAR) FROM balanced_group_split WHERE data_split = 'test')),
    ('D018', 'Dashboard inputs'),
    ('D019', 'N/A')
)
SELECT decision_id, affected_records, resulting_shape, false AS appended FROM decision_log
UNION ALL
SELECT decision_id, affected_records, (SELECT format('{:,} analytical rows', count(*)) FROM clean_sale_listings), true
FROM proposed ANTI JOIN decision_log USING (decision_id)
