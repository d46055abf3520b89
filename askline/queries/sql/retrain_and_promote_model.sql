WITH models AS (
    SELECT 'saved' AS model, * FROM saved_baseline UNION ALL SELECT 'retrained', * FROM retrained_baseline
), trial AS (
    SELECT source_order, town, property_type, price_egp FROM current_market
    GROUP BY ALL HAVING NOT bool_or(advertised_as IN (SELECT listing_id FROM scrape_at_cutoff))
), priced AS (
    SELECT whole.model, whole.fitted_rows, whole.q05, whole.q95, price_egp,
        exp(coalesce(segment.final_fit, kind.final_fit, whole.final_fit)) AS fair, abs(price_egp - fair) AS miss
    FROM models whole LEFT JOIN trial t ON true
    LEFT JOIN models segment
        ON segment.model = whole.model AND segment.property_type = t.property_type AND segment.town = t.town
    LEFT JOIN models kind ON kind.model = whole.model AND kind.property_type = t.property_type AND kind.town IS NULL
    WHERE whole.property_type IS NULL
), errors AS (
    SELECT model, fitted_rows, q05, q95, count(price_egp) AS trial_rows, avg(miss) AS mae_egp,
        median(miss) AS median_ae_egp, avg(miss / greatest(price_egp, 1)) AS mape,
        avg((price_egp BETWEEN fair * exp(q05) * (1 - 1e-9) AND fair * exp(q95) * (1 + 1e-9))::INT) AS coverage
    FROM priced GROUP BY ALL
)
SELECT *, (model = 'retrained') = EXISTS (
    SELECT 1 FROM errors challenger, errors holder
    WHERE challenger.model = 'retrained' AND holder.model = 'saved'
        AND challenger.median_ae_egp < holder.median_ae_egp * (1 - 1e-9) AND challenger.mape < holder.mape * (1 - 1e-9)
) AS is_active
FROM errors
