SELECT
    if(s.recency IS NULL, f.revenue, s.revenue) AS revenue,
    if(s.recency IS NULL, f.units_sold, s.units_sold) AS units_sold,
    if(s.recency IS NULL, f.rev_per_unit, s.rev_per_unit) AS rev_per_unit,
    coalesce(f.dim_branch_key, s.dim_branch_key) AS dim_branch_key,
    coalesce(f.dim_dealer_key, s.dim_dealer_key) AS dim_dealer_key,
    coalesce(f.dim_model_key, s.dim_model_key) AS dim_model_key,
    coalesce(f.dim_date_key, s.dim_date_key) AS dim_date_key
FROM gold_fact f
FULL JOIN (${loads/merge_source}) s
    ON f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
    AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
    AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
    AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
