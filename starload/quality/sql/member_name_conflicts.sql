SELECT dimension, batch_no, member_id, attribute AS member_name,
    count(*) AS row_count,
    max(landed_at) AS last_landed_at,
    count(*) OVER (PARTITION BY dimension, batch_no, member_id) AS name_count
FROM (${loads/landed_members})
WHERE dimension IN ('branch', 'dealer')
GROUP BY dimension, batch_no, member_id, attribute
QUALIFY name_count > 1
