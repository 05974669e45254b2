WITH star AS (${maintenance/joined_star}), broken AS (
    SELECT *, row_number() OVER () AS fact_no,
        list_position([branch_id, dealer_id, model_id, date_id], NULL) AS lacking
    FROM star
    WHERE list_count([branch_id, dealer_id, model_id, date_id]) = 3
), named AS (
    SELECT ['branch', 'dealer', 'model', 'date'][lacking] AS dimension,
        [dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key][lacking] AS old_key,
        min(s.branch_id) AS branch_id, min(s.dealer_id) AS dealer_id, min(s.model_id) AS model_id,
        min(s.date_id) AS date_id, revenue, units_sold
    FROM broken f JOIN landing_sales s USING (revenue, units_sold)
    WHERE (f.branch_id IS NULL OR s.branch_id = f.branch_id)
        AND (f.dealer_id IS NULL OR s.dealer_id = f.dealer_id)
        AND (f.model_id IS NULL OR s.model_id = f.model_id)
        AND (f.date_id IS NULL OR s.date_id = f.date_id)
    GROUP BY fact_no, dimension, old_key, revenue, units_sold
    HAVING count(DISTINCT [s.branch_id, s.dealer_id, s.model_id, s.date_id]) = 1
        AND min(list_count([s.branch_id, s.dealer_id, s.model_id, s.date_id])) = 4
)
SELECT * FROM named ANTI JOIN star USING (branch_id, dealer_id, model_id, date_id)
