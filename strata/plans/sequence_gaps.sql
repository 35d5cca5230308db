WITH bounds AS (SELECT min(cst_id) AS lo, count(*) AS n FROM crm_cust_info)
SELECT CAST(i AS BIGINT) AS missing_id
FROM bounds, range(bounds.lo, bounds.lo + bounds.n) AS r(i)
WHERE i NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
ORDER BY missing_id DESC
