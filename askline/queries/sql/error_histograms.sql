WITH errors AS (
    SELECT residual / 1000000 AS millions, abs(residual) / price_egp AS relative_error
    FROM scored_listings WHERE data_split = 'test'
), measured AS (
    SELECT 'residual_millions' AS measure, 45 AS bins,
        least(greatest(millions, quantile_cont(millions, 0.01) OVER ()), quantile_cont(millions, 0.99) OVER ()) AS x
    FROM errors
    UNION ALL SELECT 'percentage_error', 50, relative_error FROM errors
), spans AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
        quantile_cont(x, 0.95) AS visible, CAST(unnest(range(bins)) AS INT) AS bin_no
    FROM measured GROUP BY measure, bins
)
SELECT measure, bin_no, low + (high - low) * bin_no / bins AS bin_low,
    low + (high - low) * (bin_no + 1) / bins AS bin_high,
    count(*) FILTER (least(floor(bins * (x - low) / (high - low)), bins - 1) = bin_no) AS listings,
    measure <> 'percentage_error' OR bin_low <= visible AS in_view
FROM measured JOIN spans USING (measure) GROUP BY measure, bin_no, low, high, bins, visible
