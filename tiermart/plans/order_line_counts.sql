-- Per order key, the lines that carry a line number.
SELECT l_orderkey AS order_key, COUNT(l_linenumber) AS num_lineitems
FROM order_lines
GROUP BY l_orderkey
