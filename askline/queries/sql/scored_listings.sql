-- The market with tiers, fair prices, errors and confidence.
SELECT t.*, s.* EXCLUDE (source_order, listing_id, price_egp), c.* EXCLUDE (source_order),
    if(actual_vs_fair_pct = 0, 0, t.price_egp - predicted_fair_price) AS residual
FROM tiered_listings t JOIN score_listings s USING (source_order) JOIN listing_confidence c USING (source_order)
