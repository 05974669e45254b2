SELECT * REPLACE (units_sold::VARCHAR AS units_sold) FROM landing_sales
