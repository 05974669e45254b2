-- The version of each sale that counts.
SELECT * FROM (${loads/ranked_sales})
QUALIFY recency = max(recency) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
