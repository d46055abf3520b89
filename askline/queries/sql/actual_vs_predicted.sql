SELECT source_order, price_egp, predicted_fair_price,
    greatest(quantile_cont(price_egp, 0.99) OVER (), quantile_cont(predicted_fair_price, 0.99) OVER ()) AS cap
FROM score_listings WHERE data_split = 'test' QUALIFY greatest(price_egp, predicted_fair_price) <= cap * (1 + 1e-9)
