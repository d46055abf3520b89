SELECT fate AS outcome, count(*) AS records, count(*) / sum(count(*)) OVER () AS "share",
    count(*) FILTER (recovered) AS recovered_area_rows
FROM (
    SELECT if(outcome = 'kept', coalesce(exclusion_reason, 'analytical'), outcome) AS fate,
        outcome = 'kept' AND area_recovered AS recovered
    FROM remove_reposts JOIN screened_adverts USING (source_order)
) GROUP BY fate
