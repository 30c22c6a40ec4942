-- Bronze regions.
SELECT r_regionkey AS regionkey, r_name AS name, r_comment AS comment FROM region_ref
