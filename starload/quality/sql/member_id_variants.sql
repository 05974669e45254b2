WITH spellings AS (
    SELECT dimension, member_id, count(*) AS row_count,
        coalesce(sum(revenue), 0)::BIGINT AS revenue,
        translate(
            trim(member_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS plain_id
    FROM (${loads/landed_members})
    WHERE trim(member_id, ' ') <> ''
    GROUP BY dimension, member_id
)
SELECT dimension, member_id,
    first(member_id) OVER commonest_first AS usual_id,
    row_count, first(row_count) OVER commonest_first AS usual_rows, revenue
FROM spellings
WINDOW commonest_first AS (PARTITION BY dimension, plain_id ORDER BY row_count DESC, member_id)
QUALIFY member_id <> usual_id
