SELECT 'crm_sales_details' AS table_name, 'all' AS condition, count(*) AS row_count FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'quantity_above_1', count(*) FILTER (WHERE sls_quantity > 1) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', 'all', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12', 'blank_gender', count(*) FILTER (WHERE gen IS NOT NULL AND trim(gen) = '') FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12', 'one_letter_gender', count(*) FILTER (WHERE length(rtrim(gen)) = 1) FROM erp_cust_az12
