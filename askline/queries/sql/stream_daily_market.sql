SELECT CAST(scraped_time AS DATE) AS scrape_date, cleaned.town AS town, property_type, count(*) AS sightings,
    count(DISTINCT listing_id) AS distinct_listings, avg(price_egp) AS mean_price,
    median(cleaned.price_per_sqm) AS median_price_per_sqm
FROM assessed_rescrapes WHERE outcome = 'kept' AND scraped_time IS NOT NULL GROUP BY 1, 2, 3
