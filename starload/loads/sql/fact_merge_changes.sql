SELECT s.dim_branch_key, s.dim_dealer_key, s.dim_model_key, s.dim_date_key,
    CASE
        WHEN count(f.is_stored) = 0 THEN 'insert'
        WHEN bool_and(f.revenue IS NOT DISTINCT FROM s.revenue
            AND f.units_sold IS NOT DISTINCT FROM s.units_sold) THEN 'unchanged'
        ELSE 'update'
    END AS action,
    count(f.is_stored) AS target_rows,
    sum(f.revenue)::BIGINT AS old_revenue,
    sum(f.units_sold)::BIGINT AS old_units,
    s.revenue AS new_revenue,
    s.units_sold AS new_units
FROM (${loads/merge_source}) s
LEFT JOIN (SELECT *, true AS is_stored FROM gold_fact) f
    ON f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
    AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
    AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
    AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
GROUP BY ALL
