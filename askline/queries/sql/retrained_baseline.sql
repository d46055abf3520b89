-- In place of raw_listings: scrape_at_cutoff
SELECT * FROM saved_baseline
