WITH bounds AS (SELECT min(cst_id) AS lo, count(*) AS n FROM crm_cust_info),
expected AS (SELECT 'AW' || lpad(CAST(i AS VARCHAR), CAST(greatest(8, length(CAST(i AS VARCHAR))) AS INTEGER), '0') AS k FROM bounds, range(bounds.lo, bounds.lo + bounds.n) AS r(i))
SELECT k AS missing_key FROM expected
WHERE k NOT IN (SELECT cst_key FROM crm_cust_info WHERE cst_key IS NOT NULL)
ORDER BY missing_key DESC
