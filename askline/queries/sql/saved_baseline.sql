-- In place of raw_listings: canonical_adverts
SELECT property_type, town, final_fit, q05, q95,
    (SELECT count(*) FROM balanced_group_split WHERE data_split <> 'test') AS fitted_rows
FROM baseline_medians JOIN calibrate_interval ON true
