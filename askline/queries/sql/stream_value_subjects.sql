SELECT subject_id, requested_at, warnings IS NOT NULL AS accepted, predicted_price, lower_price, upper_price,
    market_tier, model_confidence, warnings
FROM valuation_subjects LEFT JOIN subject_price_and_tier USING (subject_id)
LEFT JOIN subject_confidence USING (subject_id)
