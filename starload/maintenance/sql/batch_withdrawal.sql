WITH withdrawn AS (
    SELECT DISTINCT batch_no FROM landing_sales ORDER BY batch_no DESC LIMIT 1 OFFSET 1
), remaining AS (
    SELECT * FROM (${loads/ranked_sales}) ANTI JOIN withdrawn USING (batch_no)
    QUALIFY recency = max(recency) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
)
SELECT w.branch_id, w.dealer_id, w.model_id, w.date_id,
    if(r.batch_no IS NULL, 'delete', 'restore') AS action,
    w.revenue AS withdrawn_revenue, w.units_sold AS withdrawn_units,
    r.batch_no AS restored_batch, r.revenue, r.units_sold
FROM (${loads/latest_sales}) w
LEFT JOIN remaining r
    ON w.branch_id IS NOT DISTINCT FROM r.branch_id
    AND w.dealer_id IS NOT DISTINCT FROM r.dealer_id
    AND w.model_id IS NOT DISTINCT FROM r.model_id
    AND w.date_id IS NOT DISTINCT FROM r.date_id
WHERE w.batch_no IN (SELECT batch_no FROM withdrawn)
