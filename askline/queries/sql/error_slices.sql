SELECT dimension, level_name, count(*) AS sample_size, avg(abs(residual)) AS mae_egp,
    median(abs(residual)) AS median_ae_egp, avg(abs(residual) / price_egp) AS mape
FROM scored_listings UNPIVOT (level_name FOR dimension IN (property_type, market_region, market_tier, town))
WHERE data_split = 'test' GROUP BY ALL
