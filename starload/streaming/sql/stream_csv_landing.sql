SELECT file_name, header_ok,
    count(*) FILTER (is_good) AS good_lines,
    count(*) FILTER (NOT is_good AND raw_line <> '' AND (line_no > 1 OR NOT header_ok))
        AS bad_lines,
    coalesce(sum(try_cast(cells[4] AS INT)) FILTER (is_good), 0)::BIGINT AS revenue
FROM (SELECT *, header_ok AND line_no > 1 AND fault IS NULL AS is_good FROM (${ingest/csv_lines}))
GROUP BY ALL
