WITH cells AS (
    SELECT *
    FROM (SELECT batch_no, columns(* EXCLUDE (batch_no, landed_at))::VARCHAR FROM landing_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (batch_no))))
), counts AS (
    SELECT batch_no, column_name, cell, count(*) AS n,
        if(column_name IN ('revenue', 'units_sold', 'sale_day', 'sale_month', 'sale_year'),
            cell::INT, NULL) AS number
    FROM cells
    GROUP BY ALL
)
SELECT batch_no, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    any_value(cell ORDER BY number, cell) AS min_value,
    any_value(cell ORDER BY number DESC, cell DESC) AS max_value,
    any_value(cell ORDER BY n DESC, number, cell) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
