-- In place of raw_listings: rescraped_adverts
SELECT source_order AS rescrape_id, feature, level_name, scraped_time
FROM feature_values JOIN listing_age USING (source_order) WHERE categorical
