-- Four rows per landed sale, one for the member of each dimension that it names.
SELECT 'branch' AS dimension, branch_id AS member_id, branch_name AS attribute, *
FROM landing_sales
UNION ALL SELECT 'dealer', dealer_id, dealer_name, * FROM landing_sales
UNION ALL SELECT 'model', model_id, split_part(model_id, '-', 1), * FROM landing_sales
UNION ALL SELECT 'date', date_id, NULL, * FROM landing_sales
