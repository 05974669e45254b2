-- Silver with the lowest gold key of each of its ids.
SELECT s.*,
    (SELECT min(dim_branch_key) FROM gold_branch WHERE branch_id = s.branch_id) AS dim_branch_key,
    (SELECT min(dim_dealer_key) FROM gold_dealer WHERE dealer_id = s.dealer_id) AS dim_dealer_key,
    (SELECT min(dim_model_key) FROM gold_model WHERE model_id = s.model_id) AS dim_model_key,
    (SELECT min(dim_date_key) FROM gold_date WHERE date_id = s.date_id) AS dim_date_key
FROM (${loads/ranked_sales}) s
