SELECT row_number() OVER (ORDER BY branch_id NULLS FIRST) AS dim_branch_key, *
FROM (
    SELECT branch_id, branch_name
    FROM landing_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id ORDER BY batch_no DESC, landed_at DESC, branch_name DESC NULLS LAST
    ) = 1
)
