SELECT row_number() OVER (ORDER BY dealer_id NULLS FIRST) AS dim_dealer_key, *
FROM (
    SELECT dealer_id, dealer_name
    FROM landing_sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id ORDER BY batch_no DESC, landed_at DESC, dealer_name DESC NULLS LAST
    ) = 1
)
