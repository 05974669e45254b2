WITH months AS (
    SELECT dealer_id, date_trunc('month', full_date)::DATE AS month_start,
        coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM (${maintenance/joined_star})
    WHERE dealer_id IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, a.revenue AS prev_month_revenue, b.revenue AS prev_year_revenue,
    if(b.revenue > 0, (m.revenue - b.revenue) / b.revenue, NULL) AS year_growth,
    (sum(m.revenue) OVER (
        PARTITION BY m.dealer_id, year(m.month_start) ORDER BY m.month_start
    ))::BIGINT AS ytd_revenue
FROM months m
LEFT JOIN months a ON a.dealer_id = m.dealer_id AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.dealer_id = m.dealer_id AND b.month_start = m.month_start - INTERVAL 1 YEAR
