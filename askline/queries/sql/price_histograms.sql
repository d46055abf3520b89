WITH measured AS (
    SELECT 'price' AS measure, 55 AS bins, price_egp AS x FROM clean_sale_listings
    UNION ALL SELECT 'log10_price', 45, log10(price_egp) FROM clean_sale_listings
), spans AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
        CAST(unnest(range(bins)) AS INT) AS bin_no
    FROM measured GROUP BY measure, bins
)
SELECT measure, bin_no, low + (high - low) * bin_no / bins AS bin_low,
    low + (high - low) * (bin_no + 1) / bins AS bin_high,
    count(*) FILTER (least(floor(bins * (x - low) / (high - low)), bins - 1) = bin_no) AS listings
FROM measured JOIN spans USING (measure) GROUP BY measure, bin_no, low, high, bins
