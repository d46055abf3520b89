SELECT source_order, listing_id, property_type, category, price_egp, area_value,
    if(scope_reason IS NULL, area_sqm, NULL) AS area_sqm, city,
    if(scope_reason IS NULL, clean_town, town) AS town,
    if(scope_reason IS NULL, clean_district, district) AS district,
    subdistrict, title, detail_url, exclusion_reason,
    CASE exclusion_reason
        WHEN 'unrecovered_implausible_area' THEN 'At most 20 sqm, and the text states no usable area'
        WHEN 'implausibly_large_residential_area' THEN 'Larger than 2,000 sqm'
        WHEN 'probable_deposit_or_installment_amount' THEN 'Too cheap to be the full price of the property'
        WHEN 'implausibly_high_total_price' THEN 'Asks more than 500,000,000 EGP'
        WHEN 'implausibly_high_price_per_sqm' THEN 'Asks more than 1,000,000 EGP per sqm'
        ELSE ''
    END AS exclusion_detail
FROM screened_adverts WHERE exclusion_reason IS NOT NULL
