-- What landing every extract as bronze writes.
SELECT 'region_ref' AS source_table, 'regionkey,name,comment' AS bronze_columns, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM region_ref
UNION ALL SELECT 'nation_ref', 'nationkey,name,regionkey,comment', COUNT(*), COUNT(*) FROM nation_ref
UNION ALL SELECT 'buyers', 'customer_key,name,address,nationkey,phone,acctbal,mktsegment,comment', COUNT(*), COUNT(*) FROM buyers
UNION ALL SELECT 'providers', 'suppkey,name,address,nationkey,phone,acctbal,comment', COUNT(*), COUNT(*) FROM providers
UNION ALL SELECT 'products', 'partkey,name,mfgr,brand,type,size,container,retailprice,comment', COUNT(*), COUNT(*) FROM products
UNION ALL SELECT 'part_supply', 'partkey,suppkey,availqty,supplycost,comment', COUNT(*), COUNT(*) FROM part_supply
UNION ALL SELECT 'purchase_orders', 'order_key,customer_key,orderstatus,totalprice,orderdate,orderpriority,clerk,shippriority,comment,ingested_at', COUNT(*), COUNT(*) FROM purchase_orders
UNION ALL SELECT 'order_lines', 'order_key,partkey,suppkey,linenumber,quantity,extendedprice,discount,tax,returnflag,linestatus,shipdate,commitdate,receiptdate,shipinstruct,shipmode,comment,ingested_at', COUNT(*), COUNT(*) FROM order_lines
