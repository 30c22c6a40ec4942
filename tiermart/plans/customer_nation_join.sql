-- Customers left-joined to nations; colliding nation names take the _nation suffix.
SELECT c.c_custkey AS customer_key, c.c_name AS name, c.c_address AS address, c.c_nationkey AS nationkey,
       c.c_phone AS phone, c.c_acctbal AS acctbal, c.c_mktsegment AS mktsegment, c.c_comment AS comment,
       n.n_name AS name_nation, n.n_regionkey AS regionkey, n.n_comment AS comment_nation
FROM buyers c
LEFT JOIN nation_ref n ON n.n_nationkey = c.c_nationkey
