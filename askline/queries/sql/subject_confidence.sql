WITH checked AS (
    SELECT subject_id, segment_size, list_filter([
        if(area_sqm BETWEEN low['area_sqm'] AND high['area_sqm'], NULL,
            'area_sqm is outside the central training range'),
        if(bedrooms_num BETWEEN low['bedrooms_num'] AND high['bedrooms_num'], NULL,
            'bedrooms_num is outside the central training range'),
        if(bathrooms_num BETWEEN low['bathrooms_num'] AND high['bathrooms_num'], NULL,
            'bathrooms_num is outside the central training range'),
        if(segment_size >= 30, NULL, 'Only ' || segment_size || ' comparable town/type records')
    ], lambda doubt: doubt IS NOT NULL) AS doubts
    FROM placed_subjects JOIN central_ranges ON true
)
SELECT subject_id, segment_size AS model_support_count, coalesce(array_to_string(doubts, '; '), '') AS warnings,
    CASE WHEN segment_size >= 100 AND len(doubts) = 0 THEN 'High'
        WHEN segment_size >= 30 AND len(doubts) <= 1 THEN 'Medium' ELSE 'Low' END AS model_confidence
FROM checked
