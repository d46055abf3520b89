WITH rates AS (
    SELECT 'type' AS scope, '' AS submarket_or_compound, property_type, price_per_sqm AS x FROM clean_sale_listings
    UNION ALL
    SELECT 'type_trimmed', '', property_type, price_per_sqm FROM clean_sale_listings
    QUALIFY price_per_sqm <= quantile_cont(price_per_sqm, 0.99) OVER ()
    UNION ALL
    SELECT 'compound', submarket_or_compound, property_type, price_per_sqm FROM clean_sale_listings
    WHERE submarket_or_compound <> 'Unknown'
), boxes AS (
    SELECT scope, submarket_or_compound, property_type, list(x) AS xs,
        quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3
    FROM rates GROUP BY ALL
)
SELECT scope, submarket_or_compound, property_type, len(xs) AS listings,
    least(q1, list_min([x FOR x IN xs IF x >= q1 - 1.5 * (q3 - q1)])) AS whisker_low, q1, q2, q3,
    greatest(q3, list_max([x FOR x IN xs IF x <= q3 + 1.5 * (q3 - q1)])) AS whisker_high
FROM boxes
