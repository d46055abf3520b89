-- Reads ASCII, Arabic-Indic and Persian digits; other scripts are left to the unit tests.
WITH fields AS (
    SELECT source_order, unnest(['title', 'description']) AS field,
        replace(unnest([title, description]), ',', '') AS body
    FROM raw_listings WHERE area_value <= 20
), mentions AS (
    SELECT source_order, field, [
        [figure FOR figure IN matches IF length(split_part(figure, '.', 1)) BETWEEN 2 AND 4]
        FOR matches IN [
            regexp_extract_all(body, '(?i)(\p{Nd}+(?:\.\p{Nd}+)?)[\s\v\x85\pZ]*'
                || '(?:m²|m2|sq\.?[\s\v\x85\pZ]*m|meters?|metres?|متر(?:[\s\v\x85\pZ]*مربع)?)(?:$|[^\pL\pN_])', 1),
            regexp_extract_all(body, '(?i)(\p{Nd}+(?:\.\p{Nd}+)?)[\s\v\x85\pZ]*m(?:$|[^\pL\pN_])', 1)
        ]
    ] AS figures
    FROM fields
), found AS (
    SELECT source_order, field, [
        area FOR area IN [
            try_cast(translate(figure, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789') AS DOUBLE)
            FOR figure IN if(len(figures[1]) > 0, figures[1], figures[2])
        ] IF area BETWEEN 21 AND 2000
    ][1] AS area
    FROM mentions
), best AS (
    SELECT * FROM found WHERE area IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_order ORDER BY field <> 'title') = 1
)
SELECT source_order, area_value, coalesce(area, area_value) AS area_sqm,
    if(area_value > 20, 'original', coalesce(field, 'not_recovered')) AS area_recovery_source
FROM raw_listings LEFT JOIN best USING (source_order)
WHERE area_value > 0 AND NOT isnan(area_value)
