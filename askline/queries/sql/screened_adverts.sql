-- Every advert with its repaired area, its trimmed labels and the first rule that it fails.
WITH adverts AS (
    SELECT * REPLACE (if(isnan(price_egp), NULL, price_egp) AS price_egp,
        if(isnan(area_value), NULL, area_value) AS area_value,
        if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon),
        coalesce(nullif(regexp_replace(
            COLUMNS('^(city|town|(?:sub)?district|completion_status|payment_method|furnished|listing_level|.*rooms)$'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'Unknown') AS "clean_\1"
    FROM raw_listings
)
SELECT adverts.*, area_sqm, area_recovery_source,
    CASE
        WHEN lower(category) IS DISTINCT FROM 'buy' THEN 'not_sale_listing'
        WHEN coalesce(property_type, '') NOT IN ('Apartment', 'Villa', 'Townhouse', 'Duplex', 'Chalet', 'Twin House')
            THEN 'property_type_out_of_scope'
        WHEN upper(price_currency) IS DISTINCT FROM 'EGP' THEN 'non_egp_currency'
        WHEN coalesce(price_egp, 0) <= 0 THEN 'invalid_nonpositive_price'
        WHEN area_sqm IS NULL THEN 'invalid_nonpositive_area'
    END AS scope_reason,
    coalesce(scope_reason, CASE
        WHEN area_sqm <= 20 THEN 'unrecovered_implausible_area'
        WHEN area_sqm > 2000 THEN 'implausibly_large_residential_area'
        WHEN price_egp / area_sqm < 5000 OR (price_egp < 300000 AND has_payment_wording)
            THEN 'probable_deposit_or_installment_amount'
        WHEN price_egp > 500000000 THEN 'implausibly_high_total_price'
        WHEN price_egp / area_sqm > 1000000 THEN 'implausibly_high_price_per_sqm'
    END) AS exclusion_reason,
    scope_reason IS NULL AND area_recovery_source IN ('title', 'description') AS area_recovered
FROM adverts JOIN payment_wording USING (source_order) LEFT JOIN recover_area USING (source_order)
