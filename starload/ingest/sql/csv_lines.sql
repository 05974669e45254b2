-- Every line of every file, with its file's header names, its values, and what is wrong with it.
WITH files AS (
    SELECT file_name,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_drops
), lines AS (
    SELECT file_name, string_split(lower(lines[1]), ',') AS names,
        generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS raw_line
    FROM files
), split AS (
    SELECT *,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM lines
)
SELECT *,
    names = [
        'branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id',
        'sale_day', 'sale_month', 'sale_year', 'branch_name', 'dealer_name', 'product_name'
    ] AS header_ok,
    CASE
        WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quotes'
        WHEN len(cells) <> len(names) THEN 'field_count'
        WHEN len([
            cell FOR cell IN [
                cells[list_position(names, name)]
                FOR name IN ['revenue', 'units_sold', 'sale_day', 'sale_month', 'sale_year']
            ]
            IF cell IS NOT NULL
                AND NOT (regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL)
        ]) > 0 THEN 'number'
    END AS fault
FROM split
