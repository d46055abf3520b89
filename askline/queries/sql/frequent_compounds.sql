SELECT submarket_or_compound, count(*) AS listings,
    row_number() OVER (ORDER BY listings DESC, submarket_or_compound) AS list_rank
FROM clean_sale_listings WHERE submarket_or_compound <> 'Unknown'
GROUP BY submarket_or_compound HAVING listings >= 10 QUALIFY list_rank <= 300
