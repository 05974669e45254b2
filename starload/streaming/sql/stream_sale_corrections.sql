WITH instants AS (
    SELECT * FROM landing_sales
    WHERE (branch_id || dealer_id || model_id || date_id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id, landed_at
        ORDER BY revenue DESC NULLS LAST, units_sold DESC NULLS LAST
    ) = 1
)
SELECT branch_id, dealer_id, model_id, date_id, landed_at,
    lag(landed_at) OVER sale AS previous_at,
    lag(revenue) OVER sale AS old_revenue, lag(units_sold) OVER sale AS old_units,
    revenue AS new_revenue, units_sold AS new_units
FROM instants
WINDOW sale AS (PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY landed_at)
QUALIFY previous_at IS NOT NULL
    AND (old_revenue IS DISTINCT FROM new_revenue OR old_units IS DISTINCT FROM new_units)
