SELECT *, count(*) OVER sale - 1 AS removed_rows
FROM gold_fact
WINDOW sale AS (PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
QUALIFY row_number() OVER (
    sale ORDER BY revenue DESC NULLS LAST, units_sold DESC NULLS LAST, rev_per_unit DESC NULLS LAST
) = 1
