SELECT * EXCLUDE (model_category, rev_per_unit, sale_date),
    concat_ws(',',
        if(replace(branch_id, ' ', '') <> '' AND replace(dealer_id, ' ', '') <> ''
            AND replace(model_id, ' ', '') <> '' AND replace(date_id, ' ', '') <> '',
            NULL, 'missing_id'),
        if(revenue IS NULL OR units_sold IS NULL, 'missing_measure', NULL),
        if(units_sold = 0, 'zero_units', NULL),
        if(sale_date IS NULL, 'bad_date', NULL)
    ) AS reasons
FROM (${quality/dated_sales})
WHERE reasons <> ''
