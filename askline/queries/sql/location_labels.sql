SELECT source_order, town, district, submarket_or_compound,
    if(town IN ('New Cairo City', 'Sheikh Zayed City', '6 October City', 'Mostakbal City - Future City',
        'New Capital City', 'Shorouk City', 'New Heliopolis', 'New Obour City', 'Noor City', 'Madinaty'),
        'New city', 'Established/other') AS new_city_indicator,
    if(submarket_or_compound = 'Unknown' OR submarket_or_compound ILIKE '%compounds%',
        'Broad/standalone', 'Named submarket/compound') AS compound_status,
    if(compound_status = 'Broad/standalone', 'area::' || town || '::' || district,
        'compound::' || submarket_or_compound) AS split_group
FROM clean_sale_listings
