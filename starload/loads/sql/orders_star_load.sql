SELECT o_custkey AS customer_id, c_name AS customer_name,
    l_suppkey AS supplier_id, s_name AS supplier_name,
    l_partkey AS part_id, split_part(p_name, ' ', 1) AS part_category,
    o_orderdate::DATE AS order_date,
    l_extendedprice AS revenue, l_quantity AS units_sold,
    l_extendedprice / nullif(l_quantity, 0) AS rev_per_unit
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN part ON p_partkey = l_partkey
