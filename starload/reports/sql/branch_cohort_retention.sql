WITH sales AS (
    SELECT branch_id, revenue, date_trunc('month', full_date)::DATE AS sale_month,
        min(sale_month) OVER (PARTITION BY branch_id) AS cohort_month
    FROM (${maintenance/joined_star})
    WHERE branch_id IS NOT NULL AND full_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT branch_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
    count(DISTINCT branch_id) AS active_branches, cohort_size,
    active_branches / cohort_size AS retention,
    coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
