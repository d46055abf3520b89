SELECT source_order, listing_id, market_region, town, property_type, area_sqm, price_egp / 48 AS price_usd,
    price_per_sqm / 48 AS price_per_sqm_usd, predicted_fair_price / 48 AS predicted_fair_price_usd,
    lower_fair_price / 48 AS lower_fair_price_usd, upper_fair_price / 48 AS upper_fair_price_usd,
    actual_vs_fair_pct, market_tier, pricing_status
FROM market_run_with_baseline
