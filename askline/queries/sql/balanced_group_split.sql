WITH listings AS (
    SELECT source_order, split_group, property_type, ln(price_egp) AS log_price
    FROM clean_sale_listings JOIN location_labels USING (source_order)
), whole AS (
    SELECT count(*) AS n, avg(log_price) AS mean, greatest(stddev_samp(log_price), 1e-9) AS spread,
        histogram(property_type) AS mix
    FROM listings
), names AS (
    SELECT DISTINCT split_group FROM listings
), test_draws AS (
    SELECT * FROM (SELECT split_group, unnest(range(40, 90)) AS seed FROM names)
    QUALIFY row_number() OVER (PARTITION BY seed ORDER BY md5(seed || ':' || split_group))
        <= ceil(0.15 * count(*) OVER (PARTITION BY seed))
), test_groups AS (
    SELECT split_group FROM test_draws WHERE seed = (
        SELECT seed FROM whole, (
            SELECT seed, count(*) AS size, avg(log_price) AS own_mean, histogram(property_type) AS own_mix
            FROM test_draws JOIN listings USING (split_group) GROUP BY seed
        )
        ORDER BY round(5 * abs(size / n - 0.15) + abs(own_mean - mean) / spread
            + list_avg([abs(coalesce(own_mix[kind], 0) / size - mix[kind] / n) FOR kind IN map_keys(mix)]), 10), seed
        LIMIT 1)
), validation_draws AS (
    SELECT * FROM (SELECT split_group, unnest(range(90, 140)) AS seed FROM names)
    ANTI JOIN test_groups USING (split_group)
    QUALIFY row_number() OVER (PARTITION BY seed ORDER BY md5(seed || ':' || split_group))
        <= ceil(0.1765 * count(*) OVER (PARTITION BY seed))
), validation_groups AS (
    SELECT split_group FROM validation_draws WHERE seed = (
        SELECT seed FROM whole, (
            SELECT seed, count(*) AS size, avg(log_price) AS own_mean, histogram(property_type) AS own_mix
            FROM validation_draws JOIN listings USING (split_group) GROUP BY seed
        )
        ORDER BY round(5 * abs(size / n - 0.15) + abs(own_mean - mean) / spread
            + list_avg([abs(coalesce(own_mix[kind], 0) / size - mix[kind] / n) FOR kind IN map_keys(mix)]), 10), seed
        LIMIT 1)
)
SELECT source_order, split_group, CASE WHEN split_group IN (SELECT * FROM test_groups) THEN 'test'
    WHEN split_group IN (SELECT * FROM validation_groups) THEN 'validation' ELSE 'train' END AS data_split
FROM listings
