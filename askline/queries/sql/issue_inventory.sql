WITH found AS (SELECT map(list(metric), list(records)) AS n FROM scan_data_quality),
affected AS (
    SELECT unnest([
        ('Q001', 'Placeholders that advertise no property', n['placeholder_rows']),
        ('Q002', 'Adverts that may be reposts', (SELECT count(*) FROM repost_candidate_blocks)),
        ('Q003', 'Advertiser codes used more than once',
            (SELECT rows_involved FROM key_uniqueness WHERE key_name = 'reference')),
        ('Q004', 'Bedrooms not given as a number', n['missing_bedrooms'] + n['bedrooms_studio'] + n['bedrooms_7plus']),
        ('Q005', 'Bathrooms not given as a number',
            n['missing_bathrooms'] + n['bathrooms_none'] + n['bathrooms_7plus']),
        ('Q006', 'No completion status', n['missing_completion_status']),
        ('Q007', 'No payment method', n['missing_payment_method']),
        ('Q008', 'No furnishing stated', n['missing_furnished'])
    ]::STRUCT(issue_id VARCHAR, issue VARCHAR, affected_records BIGINT)[], recursive := true), n['rows'] AS total
    FROM found
)
SELECT issue_id, issue, affected_records, 100 * affected_records / total AS affected_percent FROM affected
UNION ALL BY NAME
SELECT 'Q009' AS issue_id, 'Prices and areas span implausible ranges' AS issue,
    min(min_number) FILTER (column_name = 'price_egp') AS min_price,
    min(max_number) FILTER (column_name = 'price_egp') AS max_price,
    min(min_number) FILTER (column_name = 'area_value') AS min_area,
    min(max_number) FILTER (column_name = 'area_value') AS max_area
FROM range_inventory
UNION ALL BY NAME
SELECT 'Q010' AS issue_id, 'Columns with a single value or none' AS issue, count(*) AS affected_records,
    coalesce(string_agg(column_name, ', ' ORDER BY column_no), '') AS constant_columns
FROM inspect_raw_listings WHERE is_constant
