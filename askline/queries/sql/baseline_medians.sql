-- The baseline's two fits. A null town, or a null town and type, marks a fallback.
SELECT property_type, town, median(ln(price_egp)) FILTER (data_split = 'train') AS train_fit,
    median(ln(price_egp)) FILTER (data_split <> 'test') AS final_fit
FROM clean_sale_listings JOIN balanced_group_split USING (source_order) GROUP BY ROLLUP (property_type, town)
