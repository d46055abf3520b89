-- All sightings of each listing, numbered from its latest state backwards.
SELECT *, count(*) OVER (PARTITION BY listing_id) AS sightings, row_number() OVER (
    PARTITION BY listing_id ORDER BY scraped_time DESC NULLS LAST, origin = 'raw', origin_id DESC) AS staleness
FROM (
    SELECT 'raw' AS origin, source_order AS origin_id, * EXCLUDE (source_order) FROM assessed_adverts
    UNION ALL SELECT 'rescrape', * FROM assessed_rescrapes
) WHERE listing_id <> ''
