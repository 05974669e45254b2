WITH priced AS (
    SELECT * FROM (${loads/silver_refresh}) WHERE revenue > 0 AND units_sold > 0
), medians AS (
    SELECT model_id, list(rev_per_unit ORDER BY rev_per_unit)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY model_id
    HAVING count(*) >= 5
)
SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, rev_per_unit, median_price,
    if(rev_per_unit > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (model_id)
WHERE rev_per_unit > 2 * median_price OR rev_per_unit < median_price / 2
