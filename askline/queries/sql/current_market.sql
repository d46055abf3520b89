-- In place of raw_listings: current_scrape
SELECT c.town, c.property_type, c.price_egp, c.source_order, copies.listing_id AS advertised_as
FROM clean_sale_listings c JOIN remove_reposts copies ON copies.canonical_source_order = c.source_order
