WITH new_keys AS (
    SELECT *, dense_rank() OVER (PARTITION BY dimension ORDER BY member_id NULLS FIRST) AS new_key
    FROM (${loads/gold_members})
)
SELECT revenue, units_sold, rev_per_unit,
    new_branch.new_key AS dim_branch_key,
    new_dealer.new_key AS dim_dealer_key,
    new_model.new_key AS dim_model_key,
    new_date.new_key AS dim_date_key
FROM gold_fact f
LEFT JOIN new_keys new_branch
    ON new_branch.dimension = 'branch' AND new_branch.member_key = f.dim_branch_key
LEFT JOIN new_keys new_dealer
    ON new_dealer.dimension = 'dealer' AND new_dealer.member_key = f.dim_dealer_key
LEFT JOIN new_keys new_model
    ON new_model.dimension = 'model' AND new_model.member_key = f.dim_model_key
LEFT JOIN new_keys new_date
    ON new_date.dimension = 'date' AND new_date.member_key = f.dim_date_key
