WITH shown AS (
    SELECT filter_id, property_type, price_per_sqm AS x FROM view_matches
    QUALIFY price_per_sqm <= quantile_cont(price_per_sqm, 0.99) OVER (PARTITION BY filter_id)
), boxes AS (
    SELECT filter_id, property_type, list(x) AS xs,
        quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3
    FROM shown GROUP BY ALL
)
SELECT filter_id, property_type, len(xs) AS listings,
    least(q1, list_min([x FOR x IN xs IF x >= q1 - 1.5 * (q3 - q1)])) AS whisker_low, q1, q2, q3,
    greatest(q3, list_max([x FOR x IN xs IF x <= q3 + 1.5 * (q3 - q1)])) AS whisker_high
FROM boxes
