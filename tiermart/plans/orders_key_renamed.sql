-- purchase_orders with its two keys renamed.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus, o_totalprice, o_orderdate,
       o_orderpriority, o_clerk, o_shippriority, o_comment, o_ingested_at
FROM purchase_orders
