SELECT date_trunc('month', full_date)::DATE AS month_start,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    coalesce(sum(revenue) FILTER (side = 'after'), 0)::BIGINT AS revenue_after,
    bool_or(side = 'landed') AS touched
FROM (
    SELECT 'before' AS side, dim_date_key, revenue FROM gold_fact
    UNION ALL SELECT 'after', dim_date_key, revenue FROM (${loads/fact_upsert})
    UNION ALL SELECT 'landed', dim_date_key, revenue FROM (${loads/keyed_sales})
) LEFT JOIN gold_date USING (dim_date_key)
GROUP BY ALL
