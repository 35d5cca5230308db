SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info)) AS distinct_rows
UNION ALL
SELECT 'crm_prd_info' AS table_name, (SELECT count(*) FROM crm_prd_info) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info)) AS distinct_rows
UNION ALL
SELECT 'crm_sales_details' AS table_name, (SELECT count(*) FROM crm_sales_details) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details)) AS distinct_rows
UNION ALL
SELECT 'erp_cust_az12' AS table_name, (SELECT count(*) FROM erp_cust_az12) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_az12)) AS distinct_rows
UNION ALL
SELECT 'erp_loc_a101' AS table_name, (SELECT count(*) FROM erp_loc_a101) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_loc_a101)) AS distinct_rows
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM erp_px_cat_g1v2) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2)) AS distinct_rows
