WITH names AS (
    SELECT dealer_id, landed_at, max(dealer_name) AS dealer_name
    FROM landing_sales
    WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM names
    QUALIFY dealer_name IS DISTINCT FROM
        lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY landed_at)
), versions AS (
    SELECT dealer_id, (row_number() OVER in_time)::INT AS version_no, dealer_name,
        landed_at AS valid_from, lead(landed_at) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY dealer_id ORDER BY landed_at)
)
SELECT v.*, count(*) AS sale_rows
FROM versions v
JOIN landing_sales s ON s.dealer_id = v.dealer_id
    AND s.landed_at >= v.valid_from AND s.landed_at < coalesce(v.valid_to, 'infinity')
GROUP BY ALL
