SELECT branch_id, b.branch_name, dealer_id, d.dealer_name, model_id, model_category, date_id,
    revenue, units_sold, rev_per_unit
FROM (${loads/silver_refresh})
LEFT JOIN (${loads/dim_branch_first_load}) b USING (branch_id)
LEFT JOIN (${loads/dim_dealer_first_load}) d USING (dealer_id)
