WITH seen AS (SELECT entry AS feature, level_name, records FROM training_profile WHERE kind = 'level'),
watched AS (
    SELECT 'test' AS period, source_order, price_egp, predicted_fair_price, actual_vs_fair_pct, pricing_status,
        out_of_distribution_flags, model_confidence, bool_or(records IS NULL) AS unseen
    FROM scored_listings JOIN feature_values USING (source_order) LEFT JOIN seen USING (feature, level_name)
    WHERE data_split = 'test' AND categorical GROUP BY ALL
    UNION ALL
    SELECT coalesce(strftime(date_trunc('week', scraped_time), '%Y-%m-%d'), 'undated'), rescrape_id, price_egp,
        predicted_fair_price, actual_vs_fair_pct, pricing_status, out_of_distribution_flags, model_confidence,
        bool_or(records IS NULL)
    FROM stream_score_listings JOIN rescraped_levels USING (rescrape_id) LEFT JOIN seen USING (feature, level_name)
    GROUP BY ALL
),
errors AS (SELECT *, if(actual_vs_fair_pct = 0, 0, abs(price_egp - predicted_fair_price)) AS error FROM watched)
SELECT period, count(*) AS records, avg(error) AS mae_egp, median(error) AS median_ae_egp,
    avg(error / price_egp) AS mape,
    avg(error / price_egp) / (SELECT nullif(avg(error / price_egp), 0) FROM errors WHERE period = 'test') AS mape_ratio,
    median(price_egp / predicted_fair_price) AS median_price_ratio,
    avg(if(pricing_status = 'Fairly priced', 1, 0)) AS coverage,
    avg(if(out_of_distribution_flags > 0, 1, 0)) AS out_of_range_share,
    avg(if(model_confidence = 'Low', 1, 0)) AS low_confidence_share, avg(if(unseen, 1, 0)) AS unseen_level_share
FROM errors GROUP BY period
