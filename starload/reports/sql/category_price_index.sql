WITH years AS (
    SELECT dim_model_key, model_category, year(full_date)::INT AS sale_year,
        sum(units_sold) AS q, sum(revenue) / sum(units_sold) AS p
    FROM gold_fact JOIN gold_model USING (dim_model_key) JOIN gold_date USING (dim_date_key)
    WHERE full_date IS NOT NULL AND revenue > 0 AND units_sold > 0
    GROUP BY ALL
)
SELECT b.model_category, b.sale_year, count(*) AS matched_models,
    sum(b.p * a.q) / sum(a.p * a.q) AS price_index,
    sum(b.p * b.q) / sum(b.p * a.q) AS volume_index
FROM years a JOIN years b ON a.dim_model_key = b.dim_model_key AND a.sale_year + 1 = b.sale_year
GROUP BY ALL
