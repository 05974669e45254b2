WITH stored_sales AS (
    SELECT branch_id, dealer_id, model_id, date_id,
        count(*) AS fact_rows, sum(revenue) AS revenue, sum(units_sold) AS units_sold
    FROM (${maintenance/star_flat_export})
    GROUP BY ALL
)
SELECT coalesce(l.dealer_id, g.dealer_id) AS dealer_id,
    CASE
        WHEN g.fact_rows IS NULL THEN 'landing_only'
        WHEN l.recency IS NULL THEN 'gold_only'
        WHEN g.fact_rows = 1 AND g.revenue IS NOT DISTINCT FROM l.revenue
            AND g.units_sold IS NOT DISTINCT FROM l.units_sold THEN 'equal'
        ELSE 'different'
    END AS status,
    count(*) AS sale_count,
    coalesce(sum(l.revenue), 0)::BIGINT AS landing_revenue,
    coalesce(sum(g.revenue), 0)::BIGINT AS gold_revenue
FROM (${loads/latest_sales}) l
FULL JOIN stored_sales g
    ON l.branch_id IS NOT DISTINCT FROM g.branch_id
    AND l.dealer_id IS NOT DISTINCT FROM g.dealer_id
    AND l.model_id IS NOT DISTINCT FROM g.model_id
    AND l.date_id IS NOT DISTINCT FROM g.date_id
GROUP BY 1, 2
