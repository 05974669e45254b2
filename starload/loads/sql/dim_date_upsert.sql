WITH feed AS (
    SELECT * FROM calendar_feed
    QUALIFY row_number() OVER (
        PARTITION BY date_id
        ORDER BY sent_at DESC, full_date DESC NULLS LAST, day_of_week DESC NULLS LAST,
            day_note DESC NULLS LAST
    ) = 1
), landed AS (
    SELECT * FROM (SELECT DISTINCT date_id FROM landing_sales) LEFT JOIN feed USING (date_id)
)
SELECT g.dim_date_key, g.dim_date_key AS prior_key, g.date_id,
    if(l.sent_at IS NULL, g.full_date, l.full_date) AS full_date,
    if(l.sent_at IS NULL, g.day_of_week, l.day_of_week) AS day_of_week,
    g.day_note
FROM gold_date g LEFT JOIN landed l ON g.date_id IS NOT DISTINCT FROM l.date_id
UNION ALL
SELECT (SELECT coalesce(max(dim_date_key), 0) FROM gold_date)
        + row_number() OVER (ORDER BY date_id NULLS FIRST),
    NULL, date_id, full_date, day_of_week, day_note
FROM landed l ANTI JOIN gold_date g ON g.date_id IS NOT DISTINCT FROM l.date_id
