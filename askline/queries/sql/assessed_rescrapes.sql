-- In place of raw_listings: rescraped_adverts
SELECT source_order AS rescrape_id, * EXCLUDE (source_order) FROM assessed_adverts
