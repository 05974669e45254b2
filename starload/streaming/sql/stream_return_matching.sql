SELECT r.branch_id, r.dealer_id, r.model_id,
    r.landed_at AS returned_at, r.revenue AS return_revenue,
    s.landed_at AS sold_at, s.revenue AS sale_revenue
FROM (SELECT * FROM landing_sales WHERE units_sold < 0) r
LEFT JOIN (SELECT * FROM landing_sales WHERE units_sold > 0) s
    ON s.branch_id = r.branch_id AND s.dealer_id = r.dealer_id AND s.model_id = r.model_id
    AND s.landed_at BETWEEN r.landed_at - INTERVAL 90 DAYS AND r.landed_at
