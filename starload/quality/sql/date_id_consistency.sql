WITH days AS (
    SELECT date_id, sale_date, count(*) AS n
    FROM (${quality/dated_sales})
    WHERE date_id IS NOT NULL
    GROUP BY ALL
), ids AS (
    SELECT date_id,
        sum(n)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (sale_date IS NULL), 0)::BIGINT AS undated_rows,
        count(sale_date) AS distinct_dates,
        any_value(sale_date ORDER BY n DESC, sale_date) AS usual_date,
        coalesce(max(n) FILTER (sale_date IS NOT NULL), 0) AS usual_rows
    FROM days
    GROUP BY ALL
), gold AS (
    SELECT date_id, first(full_date ORDER BY dim_date_key) AS gold_full_date
    FROM gold_date
    GROUP BY ALL
)
SELECT *, coalesce(usual_date = gold_full_date, false) AS agrees
FROM ids LEFT JOIN gold USING (date_id)
