SELECT * FROM (
    SELECT 'branch' AS dimension, dim_branch_key AS member_key, g.branch_id AS member_id,
        'branch_name' AS attribute, g.branch_name AS old_value, u.branch_name AS new_value
    FROM gold_branch g JOIN (${loads/dim_branch_upsert}) u USING (dim_branch_key)
    UNION ALL
    SELECT 'dealer', dim_dealer_key, g.dealer_id, 'dealer_name', g.dealer_name, u.dealer_name
    FROM gold_dealer g JOIN (${loads/dim_dealer_upsert}) u USING (dim_dealer_key)
    UNION ALL
    SELECT 'model', dim_model_key, g.model_id, 'model_category', g.model_category, u.model_category
    FROM gold_model g JOIN (${loads/dim_model_upsert}) u USING (dim_model_key)
)
WHERE old_value IS DISTINCT FROM new_value
