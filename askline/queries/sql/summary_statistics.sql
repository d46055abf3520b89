SELECT measure, count(x) AS records, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
    quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM clean_sale_listings
UNPIVOT INCLUDE NULLS (x FOR measure IN (price_egp, area_sqm, price_per_sqm, bedrooms_num, bathrooms_num))
GROUP BY measure
