SELECT data_split, count(*) AS records, avg(miss) AS mae_egp, sqrt(avg(miss * miss)) AS rmse_egp,
    1 - avg(miss * miss) / nullif(var_pop(price_egp), 0) AS r2, median(miss) AS median_ae_egp,
    avg(miss / greatest(price_egp, 1)) AS mape,
    avg(2 * miss / greatest(price_egp + predicted_fair_price, 1)) AS smape,
    avg(if(pricing_status = 'Fairly priced', 1, 0)) AS coverage
FROM (SELECT *, abs(price_egp - predicted_fair_price) AS miss FROM score_listings) GROUP BY data_split
