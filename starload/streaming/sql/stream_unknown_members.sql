SELECT dimension, member_id, count(*) AS row_count,
    coalesce(sum(revenue), 0)::BIGINT AS revenue, min(landed_at) AS first_landed_at
FROM (${loads/landed_members}) ANTI JOIN (${loads/gold_members}) USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
