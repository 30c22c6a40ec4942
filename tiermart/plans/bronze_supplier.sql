-- Bronze suppliers.
SELECT s_suppkey AS suppkey, s_name AS name, s_address AS address, s_nationkey AS nationkey,
       s_phone AS phone, s_acctbal AS acctbal, s_comment AS comment
FROM providers
