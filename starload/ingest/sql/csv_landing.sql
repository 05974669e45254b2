SELECT file_name, line_no,
    cells[1] AS branch_id,
    cells[2] AS dealer_id,
    cells[3] AS model_id,
    cells[4]::INT AS revenue,
    cells[5]::INT AS units_sold,
    cells[6] AS date_id,
    cells[7]::INT AS sale_day,
    cells[8]::INT AS sale_month,
    cells[9]::INT AS sale_year,
    cells[10] AS branch_name,
    cells[11] AS dealer_name,
    cells[12] AS product_name
FROM (${ingest/csv_lines})
WHERE header_ok AND line_no > 1 AND fault IS NULL
