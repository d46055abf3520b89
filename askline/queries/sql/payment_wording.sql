SELECT source_order, listing_id, regexp_matches(lower(concat(title, ' ', description)),
    'quarter|monthly|deposit|per[\s\v\x85\pZ]+month|down[\s\v\x85\pZ]*payment|مقدم|قسط|شهري|ربع سنوي'
    || '|(^|[^\pL\pN_])dp($|[^\pL\pN_])') AS has_payment_wording
FROM raw_listings
