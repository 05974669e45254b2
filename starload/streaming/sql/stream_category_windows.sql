SELECT (landed_at::DATE - days_back::INT)::TIMESTAMP AS window_start,
    window_start + INTERVAL 7 DAYS AS window_end,
    model_category,
    count(*) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM (SELECT *, unnest(range(7)) AS days_back FROM (${loads/silver_refresh}))
GROUP BY window_start, model_category
