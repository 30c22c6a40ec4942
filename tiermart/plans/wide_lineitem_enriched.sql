-- Line items left-joined to their product, supplier and product-supplier rows.
SELECT l.l_orderkey AS order_key, l.l_partkey AS partkey, l.l_suppkey AS suppkey, l.l_linenumber AS linenumber,
       l.l_quantity AS quantity, l.l_extendedprice AS extendedprice, l.l_discount AS discount, l.l_tax AS tax,
       l.l_returnflag AS returnflag, l.l_linestatus AS linestatus, l.l_shipdate AS shipdate,
       l.l_commitdate AS commitdate, l.l_receiptdate AS receiptdate, l.l_shipinstruct AS shipinstruct,
       l.l_shipmode AS shipmode, l.l_comment AS comment, l.l_ingested_at AS ingested_at,
       p.p_name AS part_name, p.p_mfgr AS part_mfgr, p.p_brand AS part_brand, p.p_type AS part_type,
       p.p_size AS part_size, p.p_container AS part_container, p.p_retailprice AS part_retailprice,
       p.p_comment AS part_comment,
       s.s_name AS supplier_name, s.s_address AS supplier_address, s.s_nationkey AS supplier_nationkey,
       s.s_phone AS supplier_phone, s.s_acctbal AS supplier_acctbal, s.s_comment AS supplier_comment,
       ps.ps_availqty AS availqty, ps.ps_supplycost AS supplycost, ps.ps_comment AS partsupp_comment
FROM order_lines l
LEFT JOIN products p ON p.p_partkey = l.l_partkey
LEFT JOIN providers s ON s.s_suppkey = l.l_suppkey
LEFT JOIN part_supply ps ON ps.ps_partkey = l.l_partkey AND ps.ps_suppkey = l.l_suppkey
