SELECT model_id, count(*) AS row_count,
    regr_slope(ln(rev_per_unit), (sale_date - DATE '2000-01-01') / 365) AS yearly_slope,
    exp(avg(ln(rev_per_unit))) AS typical_price
FROM (${quality/dated_sales})
WHERE sale_date IS NOT NULL AND model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
GROUP BY model_id
HAVING count(DISTINCT sale_date) > 1
