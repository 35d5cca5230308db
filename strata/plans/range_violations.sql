SELECT * FROM crm_sales_details WHERE sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
