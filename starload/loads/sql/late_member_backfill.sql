WITH held AS (
    SELECT *,
        concat_ws(',',
            if(branch_id IS NOT NULL AND dim_branch_key IS NULL, 'branch', NULL),
            if(dealer_id IS NOT NULL AND dim_dealer_key IS NULL, 'dealer', NULL),
            if(model_id IS NOT NULL AND dim_model_key IS NULL, 'model', NULL),
            if(date_id IS NOT NULL AND dim_date_key IS NULL, 'date', NULL)
        ) AS waited_for
    FROM (${loads/keyed_sales})
    WHERE waited_for <> ''
), new_keys AS (
    -- No row waits for a null id, so that id is left out of the numbering.
    SELECT dimension, member_id,
        new_key - count(*) FILTER (member_id IS NULL) OVER (PARTITION BY dimension) AS new_key
    FROM (${loads/dense_key_allocation})
)
SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, waited_for,
    coalesce(dim_branch_key, new_branch.new_key) AS dim_branch_key,
    coalesce(dim_dealer_key, new_dealer.new_key) AS dim_dealer_key,
    coalesce(dim_model_key, new_model.new_key) AS dim_model_key,
    coalesce(dim_date_key, new_date.new_key) AS dim_date_key
FROM held
LEFT JOIN new_keys new_branch
    ON new_branch.dimension = 'branch' AND new_branch.member_id = branch_id
LEFT JOIN new_keys new_dealer
    ON new_dealer.dimension = 'dealer' AND new_dealer.member_id = dealer_id
LEFT JOIN new_keys new_model
    ON new_model.dimension = 'model' AND new_model.member_id = model_id
LEFT JOIN new_keys new_date
    ON new_date.dimension = 'date' AND new_date.member_id = date_id
