SELECT revenue, units_sold, rev_per_unit,
    dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
FROM (${loads/keyed_sales})
