-- The gold fact after the rows of `incoming` are merged in, with ids in place of keys. The key of a
-- new member is left open: it is the id itself, which no stored key equals.
WITH keyed AS (
    SELECT s.*,
        coalesce((SELECT min(dim_branch_key)::VARCHAR FROM gold_branch
            WHERE branch_id = s.branch_id), 'new ' || s.branch_id) AS branch_key,
        coalesce((SELECT min(dim_dealer_key)::VARCHAR FROM gold_dealer
            WHERE dealer_id = s.dealer_id), 'new ' || s.dealer_id) AS dealer_key,
        coalesce((SELECT min(dim_model_key)::VARCHAR FROM gold_model
            WHERE model_id = s.model_id), 'new ' || s.model_id) AS model_key,
        coalesce((SELECT min(dim_date_key)::VARCHAR FROM gold_date
            WHERE date_id = s.date_id), 'new ' || s.date_id) AS date_key
    FROM incoming s
), latest AS (
    SELECT * FROM keyed
    QUALIFY recency = max(recency) OVER (PARTITION BY branch_key, dealer_key, model_key, date_key)
)
SELECT
    if(s.recency IS NULL, f.revenue, s.revenue) AS revenue,
    if(s.recency IS NULL, f.units_sold, s.units_sold) AS units_sold,
    if(s.recency IS NULL, f.rev_per_unit, s.rev_per_unit) AS rev_per_unit,
    coalesce(s.branch_id, gold_branch.branch_id) AS branch_id,
    coalesce(s.dealer_id, gold_dealer.dealer_id) AS dealer_id,
    coalesce(s.model_id, gold_model.model_id) AS model_id,
    coalesce(s.date_id, gold_date.date_id) AS date_id
FROM gold_fact f
FULL JOIN latest s
    ON f.dim_branch_key::VARCHAR IS NOT DISTINCT FROM s.branch_key
    AND f.dim_dealer_key::VARCHAR IS NOT DISTINCT FROM s.dealer_key
    AND f.dim_model_key::VARCHAR IS NOT DISTINCT FROM s.model_key
    AND f.dim_date_key::VARCHAR IS NOT DISTINCT FROM s.date_key
LEFT JOIN gold_branch USING (dim_branch_key)
LEFT JOIN gold_dealer USING (dim_dealer_key)
LEFT JOIN gold_model USING (dim_model_key)
LEFT JOIN gold_date USING (dim_date_key)
