WITH newest AS (
    SELECT DISTINCT * FROM calendar_feed QUALIFY sent_at = max(sent_at) OVER (PARTITION BY date_id)
), used AS (
    SELECT *, count(*) OVER (PARTITION BY date_id) AS versions
    FROM newest
    QUALIFY row_number() OVER (
        PARTITION BY date_id
        ORDER BY full_date DESC NULLS LAST, day_of_week DESC NULLS LAST, day_note DESC NULLS LAST
    ) = 1
), landed AS (
    SELECT date_id, count(*) AS row_count, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM landing_sales
    WHERE date_id IS NOT NULL
    GROUP BY ALL
)
SELECT date_id, full_date, day_of_week,
    concat_ws(',',
        if(sent_at IS NULL, 'missing', NULL),
        if(sent_at IS NOT NULL AND (full_date IS NULL OR day_of_week IS NULL), 'incomplete', NULL),
        if(dayname(full_date) <> day_of_week, 'wrong_weekday', NULL),
        if(versions > 1, 'contested', NULL)
    ) AS problems,
    row_count, revenue
FROM landed LEFT JOIN used USING (date_id)
WHERE problems <> ''
