WITH newest AS (SELECT max(batch_no) FROM landing_sales), members AS (
    SELECT dimension AS task, bool_or(is_old) AS is_old,
        first(attribute ORDER BY version DESC) FILTER (is_old)
            IS DISTINCT FROM first(attribute ORDER BY version DESC) AS differs
    FROM (
        SELECT *, batch_no < (FROM newest) AS is_old,
            row_number() OVER (ORDER BY batch_no, landed_at, attribute NULLS FIRST) AS version
        FROM (${loads/landed_members})
    )
    GROUP BY dimension, member_id
), facts AS (
    SELECT 'fact' AS task, batch_no < (FROM newest) AS is_old, revenue AS old_revenue,
        first(revenue) OVER latest AS new_revenue,
        revenue IS DISTINCT FROM first(revenue) OVER latest
            OR units_sold IS DISTINCT FROM first(units_sold) OVER latest AS differs
    FROM (${loads/ranked_sales})
    WINDOW sale AS (PARTITION BY branch_id, dealer_id, model_id, date_id),
        latest AS (PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY recency DESC)
    QUALIFY batch_no < (FROM newest)
        OR (min(batch_no) OVER sale = (FROM newest) AND row_number() OVER latest = 1)
), tasks AS (
    SELECT task, count(*) FILTER (is_old) AS old_rows, count(is_old) AS all_rows,
        count(*) FILTER (is_old AND differs) AS changed,
        coalesce(sum(old_revenue), 0) AS old_revenue, coalesce(sum(new_revenue), 0) AS new_revenue
    FROM unnest(['branch', 'dealer', 'model', 'date', 'fact']) names(task)
    LEFT JOIN (
        FROM members
        UNION ALL BY NAME
        SELECT * REPLACE (if(is_old, old_revenue, NULL) AS old_revenue) FROM facts
    ) USING (task)
    GROUP BY task
)
SELECT unnest([1, 2, 3]) AS run_no, task,
    unnest([old_rows, 0, all_rows - old_rows]) AS inserted_rows,
    unnest([0, 0, changed]) AS changed_rows,
    unnest([old_rows, old_rows, all_rows]) AS table_rows,
    unnest(if(task = 'fact', [old_revenue, old_revenue, new_revenue], []))::BIGINT AS revenue
FROM tasks
