-- The facts after the landed sales are loaded into gold, each with the rows of its members.
-- The keys of new members are moved far up, where no stray key of the fact can equal them.
WITH branches AS (
    SELECT * REPLACE (coalesce(prior_key, dim_branch_key + (1::BIGINT << 60)) AS dim_branch_key)
    FROM (${loads/dim_branch_upsert})
), dealers AS (
    SELECT * REPLACE (coalesce(prior_key, dim_dealer_key + (1::BIGINT << 60)) AS dim_dealer_key)
    FROM (${loads/dim_dealer_upsert})
), models AS (
    SELECT * REPLACE (coalesce(prior_key, dim_model_key + (1::BIGINT << 60)) AS dim_model_key)
    FROM (${loads/dim_model_upsert})
), dates AS (
    SELECT * REPLACE (coalesce(prior_key, dim_date_key + (1::BIGINT << 60)) AS dim_date_key)
    FROM (${loads/dim_date_upsert})
), keyed AS (
    SELECT revenue, units_sold, rev_per_unit, recency,
        (SELECT min(dim_branch_key) FROM branches WHERE branch_id = s.branch_id) AS dim_branch_key,
        (SELECT min(dim_dealer_key) FROM dealers WHERE dealer_id = s.dealer_id) AS dim_dealer_key,
        (SELECT min(dim_model_key) FROM models WHERE model_id = s.model_id) AS dim_model_key,
        (SELECT min(dim_date_key) FROM dates WHERE date_id = s.date_id) AS dim_date_key
    FROM (${loads/ranked_sales}) s
), latest AS (
    SELECT * FROM keyed
    QUALIFY recency = max(recency) OVER (
        PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
    )
)
SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, model_category, date_id,
    full_date, day_of_week, day_note,
    if(s.recency IS NULL, f.revenue, s.revenue) AS revenue,
    if(s.recency IS NULL, f.units_sold, s.units_sold) AS units_sold,
    if(s.recency IS NULL, f.rev_per_unit, s.rev_per_unit) AS rev_per_unit
FROM gold_fact f
FULL JOIN latest s
    ON f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
    AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
    AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
    AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
LEFT JOIN branches ON branches.dim_branch_key = coalesce(f.dim_branch_key, s.dim_branch_key)
LEFT JOIN dealers ON dealers.dim_dealer_key = coalesce(f.dim_dealer_key, s.dim_dealer_key)
LEFT JOIN models ON models.dim_model_key = coalesce(f.dim_model_key, s.dim_model_key)
LEFT JOIN dates ON dates.dim_date_key = coalesce(f.dim_date_key, s.dim_date_key)
