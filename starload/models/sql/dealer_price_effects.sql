WITH RECURSIVE sales AS (
    SELECT dealer_id, model_id, ln(revenue / units_sold) AS y
    FROM landing_sales
    WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
), dealers(sweep, dealer_id, row_count, effect) AS (
    SELECT 0, dealer_id, count(*), 0::DOUBLE FROM sales GROUP BY dealer_id
    UNION ALL
    SELECT sweep + 1, dealer_id, count(*), avg(y - model_effect)
    FROM (
        SELECT sweep, dealer_id, y, avg(y - effect) OVER (PARTITION BY model_id) AS model_effect
        FROM sales JOIN dealers USING (dealer_id)
        WHERE sweep < 10
    )
    GROUP BY sweep, dealer_id
)
SELECT dealer_id, row_count, exp(effect) AS price_factor FROM dealers WHERE sweep = 10
