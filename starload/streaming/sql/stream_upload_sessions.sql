WITH gaps AS (
    SELECT dealer_id, landed_at, revenue,
        landed_at - lag(landed_at) OVER (PARTITION BY dealer_id ORDER BY landed_at) AS gap
    FROM landing_sales
    WHERE dealer_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTES)
            OVER (PARTITION BY dealer_id ORDER BY landed_at) AS session_no
    FROM gaps
)
SELECT dealer_id, min(landed_at) AS session_start, max(landed_at) AS session_end,
    count(*) AS row_count, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM numbered
GROUP BY dealer_id, session_no
