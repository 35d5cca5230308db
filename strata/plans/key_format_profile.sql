SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, regexp_replace(regexp_replace(cst_key, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(cst_key) AS example FROM crm_cust_info WHERE cst_key IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, regexp_replace(regexp_replace(prd_key, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(prd_key) AS example FROM crm_prd_info WHERE prd_key IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, regexp_replace(regexp_replace(sls_ord_num, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(sls_ord_num) AS example FROM crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, regexp_replace(regexp_replace(sls_prd_key, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(sls_prd_key) AS example FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, regexp_replace(regexp_replace(cid, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(cid) AS example FROM erp_cust_az12 WHERE cid IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, regexp_replace(regexp_replace(cid, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(cid) AS example FROM erp_loc_a101 WHERE cid IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, regexp_replace(regexp_replace(id, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(id) AS example FROM erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY 3
