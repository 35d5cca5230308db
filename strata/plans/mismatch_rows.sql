SELECT 'sales_vs_quantity_price' AS rule, * FROM crm_sales_details WHERE sls_sales <> sls_quantity * sls_price
UNION ALL
SELECT 'sales_vs_price', * FROM crm_sales_details WHERE sls_sales <> sls_price
