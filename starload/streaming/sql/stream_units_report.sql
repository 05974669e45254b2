SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units,
    count(*) AS row_count, max(landed_at) AS last_landed_at
FROM landing_sales
GROUP BY ALL
