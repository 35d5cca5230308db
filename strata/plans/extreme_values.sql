SELECT * FROM (SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, 'lowest' AS side, cst_create_date AS value
               FROM crm_cust_info ORDER BY cst_create_date ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'crm_cust_info', 'cst_create_date', 'highest', cst_create_date
               FROM crm_cust_info ORDER BY cst_create_date DESC NULLS LAST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'crm_prd_info', 'prd_start_dt', 'lowest', prd_start_dt
               FROM crm_prd_info ORDER BY prd_start_dt ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'crm_prd_info', 'prd_start_dt', 'highest', prd_start_dt
               FROM crm_prd_info ORDER BY prd_start_dt DESC NULLS LAST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'erp_cust_az12', 'bdate', 'lowest', bdate
               FROM erp_cust_az12 ORDER BY bdate ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'erp_cust_az12', 'bdate', 'highest', bdate
               FROM erp_cust_az12 ORDER BY bdate DESC NULLS LAST LIMIT 5)
