-- Silver with `sale_date`, which is null unless the typed-in day is a real one of 2000 to 2099.
SELECT *,
    if(sale_year BETWEEN 2000 AND 2099, try(make_date(sale_year, sale_month, sale_day)), NULL)
        AS sale_date
FROM (${loads/silver_refresh})
