SELECT o_orderkey AS order_key, c_custkey AS customer_key,
       CASE o_orderstatus WHEN 'O' THEN 'Open' WHEN 'F' THEN 'Finished' ELSE 'Unknown' END
           AS status,
       least(coalesce(lines, 0), 10) AS lines_loaded,
       greatest(coalesce(lines, 0) - 10, 0) + (c_custkey IS NULL)::BIGINT AS reject_rows
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN (SELECT l_orderkey, count(*) AS lines FROM lineitem GROUP BY ALL)
    ON l_orderkey = o_orderkey
