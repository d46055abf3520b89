-- One row per listing and model feature, with the value as text.
SELECT source_order, feature, level_name, feature IN ('market_region', 'town', 'district', 'submarket_or_compound',
    'property_type', 'completion_status', 'payment_method', 'furnished', 'listing_level', 'new_city_indicator',
    'compound_status') AS categorical
FROM (
    SELECT source_order, CAST(COLUMNS(* EXCLUDE (source_order, log_price, log_price_per_sqm)) AS VARCHAR)
    FROM model_features
) UNPIVOT INCLUDE NULLS (level_name FOR feature IN (COLUMNS(* EXCLUDE (source_order))))
