SELECT 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS row_count FROM crm_cust_info
WHERE cst_marital_status IS NOT NULL AND upper(rtrim(cst_marital_status)) NOT IN ('S', 'M') GROUP BY cst_marital_status
UNION ALL
SELECT 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info
WHERE cst_gndr IS NOT NULL AND upper(rtrim(cst_gndr)) NOT IN ('F', 'M') GROUP BY cst_gndr
