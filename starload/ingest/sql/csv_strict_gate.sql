WITH good AS (${ingest/csv_landing}),
findings AS (
    SELECT file_name, 'line' AS kind FROM good
    UNION ALL
    SELECT file_name, 'zero' FROM good WHERE units_sold = 0
    UNION ALL
    SELECT file_name, 'sale' FROM good
    GROUP BY file_name, branch_id, dealer_id, model_id, date_id HAVING count(*) > 1
    UNION ALL
    SELECT file_name, 'name' FROM good
    GROUP BY file_name, branch_id HAVING count(DISTINCT [branch_name]) > 1
    UNION ALL
    SELECT file_name, 'name' FROM good
    GROUP BY file_name, dealer_id HAVING count(DISTINCT [dealer_name]) > 1
), files AS (
    SELECT file_name,
        first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original
    FROM csv_drops
)
SELECT file_name,
    count(*) FILTER (kind = 'line') AS good_lines,
    count(*) FILTER (kind = 'name') AS name_conflicts,
    count(*) FILTER (kind = 'sale') AS repeated_sales,
    count(*) FILTER (kind = 'zero') AS zero_units,
    nullif(original, file_name) AS copy_of,
    good_lines > 0 AND name_conflicts + repeated_sales + zero_units = 0
        AND copy_of IS NULL AS accepted
FROM files LEFT JOIN findings USING (file_name)
GROUP BY file_name, original
