SELECT market_region, town, listings, median_price / 48 AS median_price_usd, mean_price / 48 AS mean_price_usd,
    median_price_per_sqm / 48 AS median_price_per_sqm_usd, median_area, type_count, list_rank
FROM location_summary WHERE list_rank <= 100
