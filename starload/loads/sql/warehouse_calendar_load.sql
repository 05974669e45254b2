SELECT date_id, full_date, day_of_week, day_note, count(*) AS fact_rows,
    coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units
FROM (${loads/merged_star})
GROUP BY ALL
