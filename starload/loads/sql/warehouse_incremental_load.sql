SELECT * EXCLUDE (full_date, day_of_week, day_note) FROM (${loads/merged_star})
