WITH gold AS (${loads/gold_members})
SELECT dimension, member_id,
    (SELECT coalesce(max(member_key), 0) FROM gold WHERE gold.dimension = n.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY member_id NULLS FIRST) AS new_key
FROM (
    SELECT DISTINCT dimension, member_id FROM (${loads/member_classification}) WHERE status = 'new'
) n
