WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY model_id) AS carriers
    FROM (
        SELECT DISTINCT branch_id, model_id
        FROM (${maintenance/joined_star})
        WHERE units_sold > 0 AND branch_id IS NOT NULL AND model_id IS NOT NULL
    )
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS both_branches,
    a.carriers AS a_branches, b.carriers AS b_branches,
    count(*) * (SELECT count(DISTINCT branch_id) FROM carried) / (a.carriers * b.carriers) AS lift
FROM carried a JOIN carried b ON a.branch_id = b.branch_id AND a.model_id < b.model_id
GROUP BY a.model_id, b.model_id, a.carriers, b.carriers
HAVING count(*) >= 3
