WITH texts AS (
    SELECT source_order, unnest(['listed', 'scraped']) AS kind, unnest([listed_date, scraped_at]) AS written
    FROM raw_listings
), parts AS (
    SELECT source_order, kind, regexp_extract(written,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM texts
), instants AS (
    SELECT source_order, kind, try_cast(part.clock AS TIMESTAMP) - to_minutes(if(part.sign = '-', -1, 1)
        * coalesce(60 * try_cast(part.hours AS INT) + try_cast(part.minutes AS INT), 0)) AS instant
    FROM parts
)
SELECT source_order, max(instant) FILTER (kind = 'listed') AS listed_time,
    max(instant) FILTER (kind = 'scraped') AS scraped_time,
    if(scraped_time < listed_time, 0, (epoch_us(scraped_time) - epoch_us(listed_time)) / 86400e6) AS listing_age_days
FROM instants GROUP BY source_order
