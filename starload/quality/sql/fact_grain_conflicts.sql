SELECT batch_no, branch_id, dealer_id, model_id, date_id,
    count(*) AS row_count,
    count(DISTINCT [revenue, units_sold]) AS figure_count,
    min(revenue) AS min_revenue,
    max(revenue) AS max_revenue
FROM landing_sales
GROUP BY ALL
HAVING row_count > 1
