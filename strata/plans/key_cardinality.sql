SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(sls_ord_num) AS non_null_count, count(DISTINCT sls_ord_num) AS distinct_count FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', count(sls_prd_key), count(DISTINCT sls_prd_key) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'sls_cust_id', count(sls_cust_id), count(DISTINCT sls_cust_id) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', 'cid', count(cid), count(DISTINCT cid) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', 'cid', count(cid), count(DISTINCT cid) FROM erp_loc_a101
