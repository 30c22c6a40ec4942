-- How order rows relate to buyer rows on the customer key.
WITH l AS (SELECT o_custkey AS k, COUNT(*) AS ln FROM purchase_orders WHERE o_custkey IS NOT NULL GROUP BY 1),
     r AS (SELECT c_custkey AS k, COUNT(*) AS rn FROM buyers WHERE c_custkey IS NOT NULL GROUP BY 1),
     j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
     s AS (
         SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
         FROM j
     )
SELECT CASE WHEN left_max IS NULL THEN 'none'
            ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
       END AS relationship,
       CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
       CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
       CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys
FROM s
