WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id,
        nullif(regexp_replace(
            translate(dealer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^a-z0-9\x{80}-\x{10FFFF}]', '', 'g'
        ), '') AS name
    FROM (
        SELECT dealer_id, dealer_name FROM landing_sales
        UNION SELECT dealer_id, dealer_name FROM gold_dealer
    )
    WHERE dealer_id <> ''
), reached(dealer_id, other_id) AS (
    SELECT dealer_id, dealer_id FROM names
    UNION
    SELECT reached.dealer_id, b.dealer_id
    FROM reached JOIN names a ON a.dealer_id = reached.other_id JOIN names b USING (name)
)
SELECT dealer_id, min(other_id) AS master_id, count(DISTINCT other_id) AS cluster_size
FROM reached
GROUP BY ALL
