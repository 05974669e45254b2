SELECT g.*,
    any_value(product_name ORDER BY batch_no DESC, landed_at DESC, product_name DESC)
        AS product_name
FROM gold_model g LEFT JOIN landing_sales s ON s.model_id IS NOT DISTINCT FROM g.model_id
GROUP BY ALL
