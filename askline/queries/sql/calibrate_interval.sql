SELECT quantile_cont(ln(price_egp) - train_fit_log_price, 0.05) AS q05,
    quantile_cont(ln(price_egp) - train_fit_log_price, 0.95) AS q95,
    median(abs(price_egp - exp(train_fit_log_price)) / price_egp) AS median_abs_percentage_error,
    count(*) AS validation_rows
FROM clean_sale_listings JOIN median_baseline USING (source_order) WHERE data_split = 'validation'
