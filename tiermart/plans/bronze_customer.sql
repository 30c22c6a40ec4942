-- Bronze customers: buyers with standard names.
SELECT c_custkey AS customer_key, c_name AS name, c_address AS address, c_nationkey AS nationkey,
       c_phone AS phone, c_acctbal AS acctbal, c_mktsegment AS mktsegment, c_comment AS comment
FROM buyers
