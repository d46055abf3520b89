-- Every cell of the advert columns as text; a missing one is null.
WITH cells AS (
    SELECT * FROM (SELECT source_order, CAST(COLUMNS(* EXCLUDE (source_order)) AS VARCHAR) FROM raw_listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_order))))
)
SELECT source_order, column_name, column_no, column_type,
    CASE WHEN cell <> '' AND NOT (column_type = 'DOUBLE' AND cell LIKE '%nan') THEN cell END AS cell
FROM cells JOIN advert_columns USING (column_name)
