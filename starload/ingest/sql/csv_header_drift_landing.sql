SELECT file_name, line_no,
    cells[list_position(names, 'branch_id')] AS branch_id,
    cells[list_position(names, 'dealer_id')] AS dealer_id,
    cells[list_position(names, 'model_id')] AS model_id,
    cells[list_position(names, 'revenue')]::INT AS revenue,
    cells[list_position(names, 'units_sold')]::INT AS units_sold,
    cells[list_position(names, 'date_id')] AS date_id,
    cells[list_position(names, 'sale_day')]::INT AS sale_day,
    cells[list_position(names, 'sale_month')]::INT AS sale_month,
    cells[list_position(names, 'sale_year')]::INT AS sale_year,
    cells[list_position(names, 'branch_name')] AS branch_name,
    cells[list_position(names, 'dealer_name')] AS dealer_name,
    cells[list_position(names, 'product_name')] AS product_name
FROM (${ingest/csv_lines})
WHERE line_no > 1 AND fault IS NULL AND list_unique(names) = len(names)
    AND list_has_all(names, ['branch_id', 'dealer_id', 'model_id', 'date_id'])
