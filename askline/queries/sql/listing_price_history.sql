WITH winners AS (
    SELECT listing_id, scraped_time, price_egp FROM ranked_sightings
    WHERE scraped_time IS NOT NULL AND isfinite(price_egp) AND price_egp > 0
    QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_time ORDER BY staleness) = 1
), changes AS (
    SELECT *, price_egp IS DISTINCT FROM lag(price_egp) OVER (PARTITION BY listing_id ORDER BY scraped_time) AS is_new
    FROM winners
), periods AS (
    SELECT listing_id, period_no, price_egp, min(scraped_time) AS valid_from, max(scraped_time) AS last_seen,
        count(*) AS sightings
    FROM (
        SELECT *, sum(is_new::INT) OVER (PARTITION BY listing_id ORDER BY scraped_time)::INT AS period_no FROM changes
    )
    GROUP BY ALL
)
SELECT listing_id, period_no, price_egp, valid_from, last_seen, lead(valid_from) OVER history AS valid_to, sightings,
    (price_egp - lag(price_egp) OVER history) / lag(price_egp) OVER history AS price_change
FROM periods WINDOW history AS (PARTITION BY listing_id ORDER BY period_no)
