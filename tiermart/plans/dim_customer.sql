-- The customer dimension: customers with nation and region names and comments.
SELECT c.c_custkey AS customer_key, c.c_name AS name, c.c_address AS address, c.c_nationkey AS nationkey,
       c.c_phone AS phone, c.c_acctbal AS acctbal, c.c_mktsegment AS mktsegment, c.c_comment AS comment,
       n.n_name AS nation_name, n.n_regionkey AS regionkey, n.n_comment AS nation_comment,
       r.r_name AS region_name, r.r_comment AS region_comment
FROM buyers c
LEFT JOIN nation_ref n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region_ref r ON r.r_regionkey = n.n_regionkey
