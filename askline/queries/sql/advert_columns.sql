-- The advert columns with their place and type.
SELECT column_name, column_type, CAST(row_number() OVER () AS INT) AS column_no
FROM (DESCRIBE SELECT * EXCLUDE (source_order) FROM raw_listings)
