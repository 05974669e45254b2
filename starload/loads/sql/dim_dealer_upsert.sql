WITH landed AS (${loads/dim_dealer_first_load})
SELECT g.dim_dealer_key, g.dim_dealer_key AS prior_key, g.dealer_id,
    if(l.dim_dealer_key IS NULL, g.dealer_name, l.dealer_name) AS dealer_name
FROM gold_dealer g LEFT JOIN landed l ON g.dealer_id IS NOT DISTINCT FROM l.dealer_id
UNION ALL
SELECT (SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dealer)
        + row_number() OVER (ORDER BY dealer_id NULLS FIRST),
    NULL, dealer_id, dealer_name
FROM landed l ANTI JOIN gold_dealer g ON g.dealer_id IS NOT DISTINCT FROM l.dealer_id
