SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname)
UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname)
UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info WHERE prd_nm <> trim(prd_nm)
