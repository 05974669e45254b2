-- Every fact with all columns of the members that its keys name.
SELECT *
FROM gold_fact
LEFT JOIN gold_branch USING (dim_branch_key)
LEFT JOIN gold_dealer USING (dim_dealer_key)
LEFT JOIN gold_model USING (dim_model_key)
LEFT JOIN gold_date USING (dim_date_key)
