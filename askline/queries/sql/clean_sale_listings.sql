SELECT source_order, listing_id, property_type, city AS market_region_original,
    CASE clean_city WHEN 'South Sainai' THEN 'South Sinai' WHEN 'Al Daqahlya' THEN 'Dakahlia'
        WHEN 'Demyat' THEN 'Damietta' ELSE clean_city END AS market_region,
    clean_town AS town, clean_district AS district, clean_subdistrict AS submarket_or_compound,
    clean_completion_status AS completion_status, clean_payment_method AS payment_method,
    clean_furnished AS furnished, clean_listing_level AS listing_level,
    price_egp, area_value AS area_original, area_sqm, area_recovery_source, price_egp / area_sqm AS price_per_sqm,
    CASE WHEN lower(clean_bedrooms) IN ('none', 'studio') THEN 0 WHEN regexp_full_match(clean_bedrooms, '[-+.\deE]+')
        THEN try_cast(replace(clean_bedrooms, '+', '') AS DOUBLE) END AS bedrooms_num,
    CASE WHEN lower(clean_bathrooms) = 'none' THEN 0 WHEN regexp_full_match(clean_bathrooms, '[-+.\deE]+')
        THEN try_cast(replace(clean_bathrooms, '+', '') AS DOUBLE) END AS bathrooms_num,
    lat, lon, title, detail_url
FROM screened_adverts WHERE exclusion_reason IS NULL
