-- requires: star
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1
UNION ALL SELECT 'crm_prd_info', 'prd_id', CAST(prd_id AS VARCHAR), count(*) FROM crm_prd_info WHERE prd_id IS NOT NULL GROUP BY prd_id HAVING count(*) > 1
UNION ALL SELECT 'erp_cust_az12', 'cid', cid, count(*) FROM erp_cust_az12 WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'erp_loc_a101', 'cid', cid, count(*) FROM erp_loc_a101 WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id, count(*) FROM erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'dim_customers', 'customer_key', CAST(customer_key AS VARCHAR), count(*) FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'product_key', CAST(product_key AS VARCHAR), count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1
