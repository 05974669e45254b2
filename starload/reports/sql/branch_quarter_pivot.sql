SELECT year(full_date)::INT AS sale_year, branch_name,
    (sum(units_sold) FILTER (quarter(full_date) = 1))::BIGINT AS q1_units,
    (sum(units_sold) FILTER (quarter(full_date) = 2))::BIGINT AS q2_units,
    (sum(units_sold) FILTER (quarter(full_date) = 3))::BIGINT AS q3_units,
    (sum(units_sold) FILTER (quarter(full_date) = 4))::BIGINT AS q4_units,
    sum(units_sold)::BIGINT AS total_units
FROM (${maintenance/joined_star})
WHERE full_date IS NOT NULL
GROUP BY ALL
