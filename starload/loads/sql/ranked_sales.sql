-- Silver, numbered so that of two versions of a sale the one that counts has the higher `recency`.
SELECT *,
    row_number() OVER (
        ORDER BY batch_no, landed_at, revenue NULLS FIRST, units_sold NULLS FIRST,
            sale_year NULLS FIRST, branch_name NULLS FIRST
    ) AS recency
FROM (${loads/silver_refresh})
