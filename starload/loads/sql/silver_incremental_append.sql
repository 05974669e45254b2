SELECT batch_no,
    if(batch_no = (SELECT max(batch_no) FROM landing_sales), 2, 1) AS run_no,
    count(*) AS row_count,
    count(DISTINCT model_category) AS categories,
    count(rev_per_unit) AS ratio_rows,
    coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM (${loads/silver_refresh})
GROUP BY batch_no
