SELECT batch_no, date_trunc('month', sale_date)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (lag > 30) AS late_rows,
    coalesce(sum(revenue) FILTER (lag > 30), 0)::BIGINT AS late_revenue,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    max(lag) AS max_lag
FROM (SELECT *, (landed_at::DATE - sale_date)::INT AS lag FROM (${quality/dated_sales}))
WHERE sale_date IS NOT NULL
GROUP BY ALL
