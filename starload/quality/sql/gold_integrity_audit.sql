WITH members AS (${loads/gold_members}),
uses AS (
    SELECT 'branch' AS dimension, dim_branch_key AS member_key, revenue FROM gold_fact
    UNION ALL SELECT 'dealer', dim_dealer_key, revenue FROM gold_fact
    UNION ALL SELECT 'model', dim_model_key, revenue FROM gold_fact
    UNION ALL SELECT 'date', dim_date_key, revenue FROM gold_fact
), orphans AS (
    SELECT * FROM uses ANTI JOIN members USING (dimension, member_key) WHERE member_key IS NOT NULL
), unused AS (
    SELECT * FROM members ANTI JOIN uses USING (dimension, member_key)
), repeated AS (
    SELECT dimension FROM members GROUP BY dimension, member_id HAVING count(*) > 1
)
SELECT name AS dimension,
    (SELECT count(*) FROM members WHERE dimension = name) AS member_rows,
    (SELECT max(member_key) FROM members WHERE dimension = name) AS max_key,
    (SELECT count(*) FROM repeated WHERE dimension = name) AS repeated_ids,
    (SELECT count(*) FROM unused WHERE dimension = name) AS unused_rows,
    (SELECT count(*) FROM uses WHERE dimension = name AND member_key IS NULL) AS null_key_facts,
    (SELECT count(*) FROM orphans WHERE dimension = name) AS orphan_facts,
    (SELECT coalesce(sum(revenue), 0)::BIGINT FROM orphans WHERE dimension = name) AS orphan_revenue
FROM (VALUES ('branch'), ('dealer'), ('model'), ('date')) dimensions(name)
