WITH sales AS (
    SELECT dealer_id, full_date, dim_branch_key, revenue FROM (${maintenance/joined_star})
)
SELECT d.dealer_id, d.full_date,
    coalesce(sum(revenue) FILTER (s.full_date = d.full_date), 0)::BIGINT AS day_revenue,
    coalesce(sum(revenue), 0)::BIGINT AS revenue_28d,
    count(DISTINCT dim_branch_key) AS branches_28d
FROM (SELECT DISTINCT dealer_id, full_date FROM sales) d
JOIN sales s ON s.dealer_id = d.dealer_id AND s.full_date BETWEEN d.full_date - 27 AND d.full_date
GROUP BY d.dealer_id, d.full_date
