-- The latest sale of each combination of keys.
SELECT * FROM (${loads/keyed_sales})
QUALIFY recency = max(recency) OVER (
    PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
)
