SELECT row_number() OVER (ORDER BY model_id NULLS FIRST) AS dim_model_key, *
FROM (SELECT DISTINCT model_id, split_part(model_id, '-', 1) AS model_category FROM landing_sales)
