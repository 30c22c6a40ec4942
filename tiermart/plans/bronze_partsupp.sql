-- Bronze product-supplier rows.
SELECT ps_partkey AS partkey, ps_suppkey AS suppkey, ps_availqty AS availqty,
       ps_supplycost AS supplycost, ps_comment AS comment
FROM part_supply
