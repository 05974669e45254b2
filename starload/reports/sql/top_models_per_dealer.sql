SELECT dealer_id,
    (row_number() OVER (PARTITION BY dealer_id ORDER BY revenue DESC, model_id))::INT AS model_rank,
    model_id, revenue, units,
    (sum(revenue) OVER (PARTITION BY dealer_id))::BIGINT AS dealer_revenue
FROM (
    SELECT dealer_id, model_id,
        coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM (${maintenance/joined_star})
    WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY model_rank <= 3
