-- The later sightings that are their listing's current state.
SELECT * FROM rescraped_adverts WHERE source_order IN (SELECT origin_id FROM upsert_rescrapes WHERE origin = 'rescrape')
