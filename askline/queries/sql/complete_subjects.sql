WITH accepted AS (
    SELECT subject_id, if(isnan(COLUMNS('^area_sqm$|_num$')), NULL, COLUMNS('^area_sqm$|_num$')),
        coalesce(COLUMNS(* EXCLUDE (subject_id, area_sqm, bedrooms_num, bathrooms_num, requested_at)), 'Unknown')
    FROM valuation_subjects
    WHERE coalesce(if(isnan(area_sqm), NULL, area_sqm), 21) BETWEEN 21 AND 2000
        AND coalesce(if(isnan(bedrooms_num), NULL, bedrooms_num), 0) BETWEEN 0 AND 20
        AND coalesce(if(isnan(bathrooms_num), NULL, bathrooms_num), 0) BETWEEN 0 AND 20
), medians AS (
    SELECT town, property_type, median(COLUMNS('^(area_sqm|lat|lon|images_count|listing_age_days|amenities_count)$'))
    FROM model_features GROUP BY GROUPING SETS (town, property_type, ())
), filled AS (
    SELECT s.* REPLACE (coalesce(s.area_sqm, kind.area_sqm, whole.area_sqm) AS area_sqm,
            coalesce(bedrooms_num, 3) AS bedrooms_num, coalesce(bathrooms_num, 2) AS bathrooms_num),
        coalesce(place.lat, whole.lat) AS lat, coalesce(place.lon, whole.lon) AS lon,
        coalesce(place.images_count, whole.images_count) AS images_count,
        coalesce(place.listing_age_days, whole.listing_age_days) AS listing_age_days,
        coalesce(place.amenities_count, whole.amenities_count) AS amenities_count
    FROM accepted s LEFT JOIN medians place ON place.town = s.town
    LEFT JOIN medians kind ON kind.property_type = s.property_type
    JOIN medians whole ON whole.town IS NULL AND whole.property_type IS NULL
)
SELECT subject_id, area_sqm, bedrooms_num, bathrooms_num, lat, lon, images_count, listing_age_days, amenities_count,
    bedrooms_num / area_sqm * 100 AS bedrooms_per_100_sqm, bathrooms_num / area_sqm * 100 AS bathrooms_per_100_sqm,
    0 AS is_premium, 0 AS is_featured, 0 AS has_view_360, market_region, town, district, submarket_or_compound,
    property_type, completion_status, payment_method, furnished, listing_level,
    if(town IN ('New Cairo City', 'Sheikh Zayed City', '6 October City', 'Mostakbal City - Future City',
        'New Capital City', 'Shorouk City', 'New Heliopolis', 'New Obour City', 'Noor City', 'Madinaty'),
        'New city', 'Established/other') AS new_city_indicator,
    if(submarket_or_compound = 'Unknown' OR submarket_or_compound ILIKE '%compounds%',
        'Broad/standalone', 'Named submarket/compound') AS compound_status
FROM filled
