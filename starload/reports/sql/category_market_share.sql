SELECT *,
    if(sum(units) OVER market > 0, units / sum(units) OVER market, NULL) AS unit_share,
    (rank() OVER (market ORDER BY units DESC))::INT AS share_rank
FROM (
    SELECT date_trunc('quarter', full_date)::DATE AS quarter_start, model_category,
        coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM (${maintenance/joined_star})
    WHERE full_date IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY quarter_start)
