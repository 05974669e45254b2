SELECT row_number() OVER (ORDER BY date_id NULLS FIRST) AS dim_date_key, date_id
FROM (SELECT DISTINCT date_id FROM landing_sales)
