-- nation_ref with the n_ prefix removed from its column names.
SELECT n_nationkey AS nationkey, n_name AS name, n_regionkey AS regionkey, n_comment AS comment
FROM nation_ref
