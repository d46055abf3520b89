WITH towns AS (
    SELECT town, count(*) AS listings, median(price_per_sqm) AS median_price_per_sqm
    FROM clean_sale_listings GROUP BY town
)
SELECT *, (rank() OVER by_price + count(*) OVER by_price) / 2 / count(*) OVER () AS town_percentile,
    if(town_percentile >= 0.75, 'Top-quartile town', 'Other town') AS luxury_location_indicator
FROM towns WINDOW by_price AS (ORDER BY median_price_per_sqm)
