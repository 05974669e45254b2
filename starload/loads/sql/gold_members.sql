-- The rows of all four gold dimensions.
SELECT 'branch' AS dimension, branch_id AS member_id, dim_branch_key AS member_key FROM gold_branch
UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key FROM gold_dealer
UNION ALL SELECT 'model', model_id, dim_model_key FROM gold_model
UNION ALL SELECT 'date', date_id, dim_date_key FROM gold_date
