SELECT row_number() OVER (ORDER BY round(abs(price_egp - predicted_fair_price), 2) DESC, source_order) AS list_rank,
    source_order, listing_id, property_type, town, area_sqm, price_egp, predicted_fair_price,
    abs(price_egp - predicted_fair_price) AS absolute_error, absolute_error / price_egp AS absolute_percentage_error,
    pricing_status
FROM scored_listings WHERE data_split = 'test' QUALIFY list_rank <= 10
