WITH cells AS (
    SELECT town, property_type, median(price_per_sqm) AS rate FROM clean_sale_listings
    WHERE town IN (SELECT town FROM clean_sale_listings GROUP BY town ORDER BY count(*) DESC, town LIMIT 20)
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT * FROM cells PIVOT (max(rate) FOR property_type IN ('Apartment' AS apartment, 'Villa' AS villa,
    'Townhouse' AS townhouse, 'Duplex' AS duplex, 'Chalet' AS chalet, 'Twin House' AS twin_house))
