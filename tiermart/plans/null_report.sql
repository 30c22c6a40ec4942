-- Row count and null count of every column of every source table.
SELECT 'region_ref' AS table_name, 'r_regionkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(r_regionkey) AS null_count FROM region_ref
UNION ALL
SELECT 'region_ref' AS table_name, 'r_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(r_name) AS null_count FROM region_ref
UNION ALL
SELECT 'region_ref' AS table_name, 'r_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(r_comment) AS null_count FROM region_ref
UNION ALL
SELECT 'nation_ref' AS table_name, 'n_nationkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(n_nationkey) AS null_count FROM nation_ref
UNION ALL
SELECT 'nation_ref' AS table_name, 'n_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(n_name) AS null_count FROM nation_ref
UNION ALL
SELECT 'nation_ref' AS table_name, 'n_regionkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(n_regionkey) AS null_count FROM nation_ref
UNION ALL
SELECT 'nation_ref' AS table_name, 'n_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(n_comment) AS null_count FROM nation_ref
UNION ALL
SELECT 'buyers' AS table_name, 'c_custkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_custkey) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_name) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_address' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_address) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_nationkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_nationkey) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_phone' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_phone) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_acctbal' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_acctbal) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_mktsegment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_mktsegment) AS null_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'c_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(c_comment) AS null_count FROM buyers
UNION ALL
SELECT 'providers' AS table_name, 's_suppkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_suppkey) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 's_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_name) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 's_address' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_address) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 's_nationkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_nationkey) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 's_phone' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_phone) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 's_acctbal' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_acctbal) AS null_count FROM providers
UNION ALL
SELECT 'providers' AS table_name, 's_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(s_comment) AS null_count FROM providers
UNION ALL
SELECT 'products' AS table_name, 'p_partkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_partkey) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_name) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_mfgr' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_mfgr) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_brand' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_brand) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_type' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_type) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_size' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_size) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_container' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_container) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_retailprice' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_retailprice) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'p_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(p_comment) AS null_count FROM products
UNION ALL
SELECT 'part_supply' AS table_name, 'ps_partkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ps_partkey) AS null_count FROM part_supply
UNION ALL
SELECT 'part_supply' AS table_name, 'ps_suppkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ps_suppkey) AS null_count FROM part_supply
UNION ALL
SELECT 'part_supply' AS table_name, 'ps_availqty' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ps_availqty) AS null_count FROM part_supply
UNION ALL
SELECT 'part_supply' AS table_name, 'ps_supplycost' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ps_supplycost) AS null_count FROM part_supply
UNION ALL
SELECT 'part_supply' AS table_name, 'ps_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ps_comment) AS null_count FROM part_supply
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_orderkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_orderkey) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_custkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_custkey) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_orderstatus' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_orderstatus) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_totalprice' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_totalprice) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_orderdate' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_orderdate) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_orderpriority' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_orderpriority) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_clerk' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_clerk) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_shippriority' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_shippriority) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_comment) AS null_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_ingested_at' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(o_ingested_at) AS null_count FROM purchase_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'l_orderkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_orderkey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_partkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_partkey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_suppkey' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_suppkey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_linenumber' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_linenumber) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_quantity' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_quantity) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_extendedprice' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_extendedprice) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_discount' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_discount) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_tax' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_tax) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_returnflag' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_returnflag) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_linestatus' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_linestatus) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_shipdate' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_shipdate) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_commitdate' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_commitdate) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_receiptdate' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_receiptdate) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_shipinstruct' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_shipinstruct) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_shipmode' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_shipmode) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_comment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_comment) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_ingested_at' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(l_ingested_at) AS null_count FROM order_lines
UNION ALL
SELECT 'run_metadata' AS table_name, 'run_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(run_id) AS null_count FROM run_metadata
UNION ALL
SELECT 'run_metadata' AS table_name, 'metadata' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(metadata) AS null_count FROM run_metadata
