WITH landed AS (${loads/dim_branch_first_load})
SELECT g.dim_branch_key, g.dim_branch_key AS prior_key, g.branch_id,
    if(l.dim_branch_key IS NULL, g.branch_name, l.branch_name) AS branch_name
FROM gold_branch g LEFT JOIN landed l ON g.branch_id IS NOT DISTINCT FROM l.branch_id
UNION ALL
SELECT (SELECT coalesce(max(dim_branch_key), 0) FROM gold_branch)
        + row_number() OVER (ORDER BY branch_id NULLS FIRST),
    NULL, branch_id, branch_name
FROM landed l ANTI JOIN gold_branch g ON g.branch_id IS NOT DISTINCT FROM l.branch_id
