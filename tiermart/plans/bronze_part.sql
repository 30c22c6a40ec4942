-- Bronze products.
SELECT p_partkey AS partkey, p_name AS name, p_mfgr AS mfgr, p_brand AS brand, p_type AS type,
       p_size AS size, p_container AS container, p_retailprice AS retailprice, p_comment AS comment
FROM products
