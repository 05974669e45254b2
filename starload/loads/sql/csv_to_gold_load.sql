WITH incoming AS (
    SELECT *,
        revenue::DOUBLE / nullif(units_sold, 0) AS rev_per_unit,
        row_number() OVER (ORDER BY arrived_at, file_name, line_no) AS recency
    FROM (${ingest/csv_landing})
    JOIN (SELECT file_name, arrived_at FROM csv_drops) USING (file_name)
)
SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold FROM (${loads/merged_ids})
