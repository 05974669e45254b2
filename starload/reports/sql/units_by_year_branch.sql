SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units
FROM landing_sales
GROUP BY ALL
ORDER BY sale_year NULLS FIRST, total_units DESC NULLS LAST
