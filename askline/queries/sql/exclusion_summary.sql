SELECT exclusion_reason, count(*) AS records, count(*) FILTER (area_recovered) AS recovered_area_rows
FROM screened_adverts WHERE exclusion_reason IS NOT NULL GROUP BY exclusion_reason
