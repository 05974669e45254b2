SELECT grouping(sale_year, model_category, dealer_id)::INT AS rollup_level,
    sale_year, model_category, dealer_id,
    count(*) AS fact_rows,
    coalesce(sum(revenue), 0)::BIGINT AS revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    count(DISTINCT dim_branch_key) AS branch_keys,
    coalesce(sum(revenue), 0)::DOUBLE / nullif(sum(units_sold), 0) AS avg_price
FROM (SELECT *, year(full_date)::INT AS sale_year FROM (${maintenance/joined_star}))
GROUP BY CUBE (sale_year, model_category, dealer_id)
HAVING count(*) > 0
