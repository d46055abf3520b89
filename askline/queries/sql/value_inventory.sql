SELECT column_name, coalesce(cell, '<MISSING>') AS cell_value, count(*) AS records,
    row_number() OVER (PARTITION BY column_name ORDER BY records DESC, cell_value) AS list_rank
FROM advert_cells
WHERE column_name IN ('category', 'listing_type', 'property_type', 'offering_type', 'completion_status', 'price_period',
    'price_currency', 'city', 'area_unit', 'furnished', 'listing_level', 'payment_method')
GROUP BY column_name, cell_value
