WITH landed AS (${loads/dim_model_first_load})
SELECT g.dim_model_key, g.dim_model_key AS prior_key, g.model_id,
    if(l.dim_model_key IS NULL, g.model_category, l.model_category) AS model_category
FROM gold_model g LEFT JOIN landed l ON g.model_id IS NOT DISTINCT FROM l.model_id
UNION ALL
SELECT (SELECT coalesce(max(dim_model_key), 0) FROM gold_model)
        + row_number() OVER (ORDER BY model_id NULLS FIRST),
    NULL, model_id, model_category
FROM landed l ANTI JOIN gold_model g ON g.model_id IS NOT DISTINCT FROM l.model_id
