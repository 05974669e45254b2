SELECT l.*, g.member_key, if(g.member_key IS NULL, 'new', 'old') AS status
FROM (SELECT DISTINCT dimension, member_id, attribute FROM (${loads/landed_members})) l
LEFT JOIN (${loads/gold_members}) g
    ON g.dimension = l.dimension AND g.member_id IS NOT DISTINCT FROM l.member_id
