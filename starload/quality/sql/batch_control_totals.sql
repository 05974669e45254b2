WITH versions AS (
    SELECT *, count(*) OVER sale_in_batch AS rows
    FROM (${loads/ranked_sales})
    WINDOW sale_in_batch AS (PARTITION BY branch_id, dealer_id, model_id, date_id, batch_no)
    QUALIFY recency = max(recency) OVER sale_in_batch
), compared AS (
    SELECT batch_no, rows, revenue, lag(revenue) OVER sale AS earlier_revenue,
        row_number() OVER sale = 1 AS is_new,
        revenue IS DISTINCT FROM lag(revenue) OVER sale
            OR units_sold IS DISTINCT FROM lag(units_sold) OVER sale AS differs
    FROM versions
    WINDOW sale AS (PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY batch_no)
)
SELECT batch_no, sum(rows)::BIGINT AS landed_rows, sum(rows - 1)::BIGINT AS superseded_rows,
    count(*) FILTER (is_new) AS new_sales,
    count(*) FILTER (NOT is_new AND differs) AS corrected_sales,
    count(*) FILTER (NOT is_new AND NOT differs) AS resent_sales,
    (coalesce(sum(revenue), 0) - coalesce(sum(earlier_revenue), 0))::BIGINT AS revenue_change
FROM compared
GROUP BY batch_no
