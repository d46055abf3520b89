WITH spans AS (
    SELECT filter_id, if(min(price_egp) = max(price_egp), 0.5, 0) AS margin,
        min(price_egp) - margin AS low, max(price_egp) + margin AS high
    FROM view_matches GROUP BY filter_id
), counts AS (
    SELECT filter_id, CAST(least(floor(55 * (price_egp - low) / (high - low)), 54) AS INT) AS bin_no, count(*) AS found
    FROM view_matches JOIN spans USING (filter_id) GROUP BY ALL
)
SELECT filter_id, bin_no, low + (high - low) * bin_no / 55 AS bin_low,
    low + (high - low) * (bin_no + 1) / 55 AS bin_high, coalesce(found, 0) AS listings
FROM (SELECT *, CAST(unnest(range(55)) AS INT) AS bin_no FROM spans) LEFT JOIN counts USING (filter_id, bin_no)
