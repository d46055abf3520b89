WITH published AS (
    SELECT 'summary_statistics' AS table_name, measure AS key_1, '' AS key_2, to_json(t) AS cells
    FROM summary_statistics t
    UNION ALL SELECT 'property_type_summary', property_type, '', to_json(t) FROM property_type_summary t
    UNION ALL SELECT 'location_summary', market_region, town, to_json(t) FROM location_summary t
    UNION ALL SELECT 'submarket_summary', town, submarket_or_compound, to_json(t) FROM submarket_summary t
    UNION ALL SELECT 'tier_summary', market_tier, '', to_json(t) FROM tier_summary t
    UNION ALL SELECT 'feature_missingness', feature, '', to_json(t) FROM feature_missingness t
)
SELECT table_name, key_1, key_2, column_name, try_cast(cells ->> column_name AS DOUBLE) AS cell_value
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM published)
WHERE column_name NOT IN (
    'measure', 'property_type', 'market_region', 'town', 'submarket_or_compound', 'market_tier', 'feature')
