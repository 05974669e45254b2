SELECT file_name, line_no, if(header_ok, fault, 'header') AS reason, raw_line
FROM (${ingest/csv_lines})
WHERE raw_line <> '' AND NOT (header_ok AND line_no = 1) AND reason IS NOT NULL
