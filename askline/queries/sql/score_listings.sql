SELECT source_order, listing_id, data_split, price_egp, exp(final_fit_log_price) AS predicted_fair_price,
    exp(final_fit_log_price + q05) AS lower_fair_price, exp(final_fit_log_price + q95) AS upper_fair_price,
    predicted_fair_price / area_sqm AS predicted_fair_price_per_sqm,
    if(abs(price_egp / predicted_fair_price - 1) <= 1e-9, 0,
        (price_egp - predicted_fair_price) / predicted_fair_price) AS actual_vs_fair_pct,
    CASE WHEN price_egp < lower_fair_price * (1 - 1e-9) THEN 'Underpriced'
        WHEN price_egp > upper_fair_price * (1 + 1e-9) THEN 'Overpriced' ELSE 'Fairly priced' END AS pricing_status
FROM clean_sale_listings JOIN median_baseline USING (source_order) JOIN calibrate_interval ON true
