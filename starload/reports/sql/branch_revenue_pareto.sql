WITH branches AS (
    SELECT branch_id, sum(revenue)::BIGINT AS revenue
    FROM (${maintenance/joined_star})
    WHERE branch_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(revenue) > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS branch_rank,
        (sum(revenue) OVER best_first)::BIGINT AS cumulative_revenue,
        sum(revenue) OVER () AS total
    FROM branches
    WINDOW best_first AS (ORDER BY revenue DESC, branch_id)
)
SELECT * EXCLUDE (total), cumulative_revenue / total AS cumulative_share,
    CASE
        WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
