SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, model_category, date_id,
    revenue, units_sold, rev_per_unit, full_date, day_of_week, year(full_date)::INT AS sale_year
FROM (${maintenance/joined_star})
