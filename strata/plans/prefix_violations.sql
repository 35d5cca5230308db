SELECT 'crm_sales_details' AS table_name, sls_ord_num AS key_value, count(*) AS row_count FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND NOT starts_with(upper(rtrim(sls_ord_num)), 'SO') GROUP BY sls_ord_num
UNION ALL
SELECT 'erp_cust_az12', cid, count(*) FROM erp_cust_az12
WHERE cid IS NOT NULL AND NOT (starts_with(upper(rtrim(cid)), 'NASA') OR starts_with(upper(rtrim(cid)), 'AW')) GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*) FROM erp_loc_a101
WHERE cid IS NOT NULL AND NOT starts_with(upper(rtrim(cid)), 'AW') GROUP BY cid
