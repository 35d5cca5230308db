SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS row_count FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12 GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
