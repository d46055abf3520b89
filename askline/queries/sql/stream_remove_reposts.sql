-- In place of raw_listings: rescraped_adverts
SELECT best.source_order AS rescrape_id, best.listing_id, title, if(isnan(price_egp), NULL, price_egp) AS price_egp,
    count(*) AS group_size
FROM remove_reposts JOIN raw_listings best ON best.source_order = canonical_source_order GROUP BY ALL
