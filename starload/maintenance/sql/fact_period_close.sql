WITH closed AS (SELECT dim_date_key FROM gold_date WHERE full_date < DATE '2023-01-01')
SELECT place, dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, revenue, units_sold
FROM (
    SELECT 'live' AS place, * FROM (${loads/fact_upsert}) ANTI JOIN closed USING (dim_date_key)
    UNION ALL BY NAME
    SELECT 'archive' AS place, * FROM gold_fact SEMI JOIN closed USING (dim_date_key)
    UNION ALL BY NAME
    SELECT 'set_aside' AS place, * FROM (${loads/keyed_sales}) SEMI JOIN closed USING (dim_date_key)
)
