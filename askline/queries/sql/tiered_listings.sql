-- The market with each listing's tier.
SELECT c.*, tier_score, market_tier FROM clean_sale_listings c JOIN market_tiers USING (source_order)
