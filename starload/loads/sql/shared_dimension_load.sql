WITH placed AS (
    SELECT o_orderkey, o_totalprice, c_mktsegment AS segment,
        date_trunc('month', o_orderdate)::DATE AS order_month
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
), events AS (
    SELECT segment, order_month AS month_start, true AS is_order, o_totalprice FROM placed
    UNION ALL BY NAME
    SELECT segment, date_trunc('month', l_shipdate)::DATE AS month_start, false AS is_order,
        l_extendedprice, order_month
    FROM lineitem LEFT JOIN placed ON l_orderkey = o_orderkey
)
SELECT segment, month_start,
    count(*) FILTER (is_order) AS order_count, coalesce(sum(o_totalprice), 0) AS ordered_value,
    count(*) FILTER (NOT is_order) AS shipped_lines,
    coalesce(sum(l_extendedprice), 0) AS shipped_value,
    count(*) FILTER (order_month < month_start) AS backlog_lines
FROM events
GROUP BY ALL
