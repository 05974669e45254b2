WITH matched AS (
    SELECT revenue,
        (SELECT count(*) FROM gold_branch WHERE branch_id = s.branch_id) AS branch_matches,
        (SELECT count(*) FROM gold_dealer WHERE dealer_id = s.dealer_id) AS dealer_matches,
        (SELECT count(*) FROM gold_model WHERE model_id = s.model_id) AS model_matches,
        (SELECT count(*) FROM gold_date WHERE date_id = s.date_id) AS date_matches
    FROM landing_sales s
), fanned AS (
    SELECT *,
        greatest(branch_matches, 1) * greatest(dealer_matches, 1)
            * greatest(model_matches, 1) * greatest(date_matches, 1) AS copies
    FROM matched
)
SELECT branch_matches, dealer_matches, model_matches, date_matches,
    count(*) AS landing_rows,
    coalesce(sum(revenue), 0)::BIGINT AS landing_revenue,
    sum(copies)::BIGINT AS joined_rows,
    coalesce(sum(revenue * copies), 0)::BIGINT AS joined_revenue
FROM fanned
GROUP BY ALL
