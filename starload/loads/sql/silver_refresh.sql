SELECT *,
    split_part(model_id, '-', 1) AS model_category,
    revenue::DOUBLE / nullif(units_sold, 0) AS rev_per_unit
FROM landing_sales
