-- The saved views with their unset bounds taken from the market.
SELECT * REPLACE (
    coalesce(if(isnan(area_min), NULL, area_min),
        (SELECT min(area_sqm) FROM clean_sale_listings)) AS area_min,
    coalesce(if(isnan(area_max), NULL, area_max),
        (SELECT quantile_cont(area_sqm, 0.99) FROM clean_sale_listings)) AS area_max,
    coalesce(if(isnan(price_min), NULL, price_min),
        (SELECT min(price_egp) FROM clean_sale_listings)) AS price_min,
    coalesce(if(isnan(price_max), NULL, price_max),
        (SELECT quantile_cont(price_egp, 0.99) FROM clean_sale_listings)) AS price_max)
FROM dashboard_filters
