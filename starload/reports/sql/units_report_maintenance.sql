SELECT as_of_batch, sale_year, branch_name,
    count(*) AS sale_count, sum(units_sold)::BIGINT AS total_units
FROM (
    SELECT *
    FROM (SELECT DISTINCT batch_no AS as_of_batch FROM landing_sales)
    JOIN (${loads/ranked_sales}) ON batch_no <= as_of_batch
    QUALIFY recency = max(recency) OVER (
        PARTITION BY as_of_batch, branch_id, dealer_id, model_id, date_id
    )
)
GROUP BY ALL
