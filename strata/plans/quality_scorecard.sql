WITH crm_cust_info_checks AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE cst_id IS NULL) AS null_cst_id,
        count(*) FILTER (WHERE cst_key IS NULL) AS null_cst_key,
        count(*) FILTER (WHERE cst_firstname IS NULL) AS null_cst_firstname,
        count(*) FILTER (WHERE cst_lastname IS NULL) AS null_cst_lastname,
        count(*) FILTER (WHERE cst_marital_status IS NULL) AS null_cst_marital_status,
        count(*) FILTER (WHERE cst_gndr IS NULL) AS null_cst_gndr,
        count(*) FILTER (WHERE cst_create_date IS NULL) AS null_cst_create_date,
        count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname)) AS untrimmed_cst_firstname,
        count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname)) AS untrimmed_cst_lastname,
        count(*) FILTER (WHERE cst_marital_status IS NOT NULL AND upper(rtrim(cst_marital_status)) NOT IN ('S', 'M')) AS domain_cst_marital_status,
        count(*) FILTER (WHERE cst_gndr IS NOT NULL AND upper(rtrim(cst_gndr)) NOT IN ('F', 'M')) AS domain_cst_gndr
    FROM crm_cust_info),
crm_prd_info_checks AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE prd_id IS NULL) AS null_prd_id,
        count(*) FILTER (WHERE prd_key IS NULL) AS null_prd_key,
        count(*) FILTER (WHERE prd_nm IS NULL) AS null_prd_nm,
        count(*) FILTER (WHERE prd_cost IS NULL) AS null_prd_cost,
        count(*) FILTER (WHERE prd_line IS NULL) AS null_prd_line,
        count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_prd_start_dt,
        count(*) FILTER (WHERE prd_end_dt IS NULL) AS null_prd_end_dt,
        count(*) FILTER (WHERE prd_nm <> trim(prd_nm)) AS untrimmed_prd_nm,
        count(*) FILTER (WHERE prd_start_dt > prd_end_dt) AS version_chronology
    FROM crm_prd_info),
crm_sales_details_checks AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE sls_ord_num IS NULL) AS null_sls_ord_num,
        count(*) FILTER (WHERE sls_prd_key IS NULL) AS null_sls_prd_key,
        count(*) FILTER (WHERE sls_cust_id IS NULL) AS null_sls_cust_id,
        count(*) FILTER (WHERE sls_order_dt IS NULL) AS null_sls_order_dt,
        count(*) FILTER (WHERE sls_ship_dt IS NULL) AS null_sls_ship_dt,
        count(*) FILTER (WHERE sls_due_dt IS NULL) AS null_sls_due_dt,
        count(*) FILTER (WHERE sls_sales IS NULL) AS null_sls_sales,
        count(*) FILTER (WHERE sls_quantity IS NULL) AS null_sls_quantity,
        count(*) FILTER (WHERE sls_price IS NULL) AS null_sls_price,
        count(*) FILTER (WHERE sls_ord_num IS NOT NULL AND NOT starts_with(upper(rtrim(sls_ord_num)), 'SO')) AS prefix_sls_ord_num,
        count(*) FILTER (WHERE (CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) IS NULL) AS unparseable_sls_order_dt,
        count(*) FILTER (WHERE (CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') END) IS NULL) AS unparseable_sls_ship_dt,
        count(*) FILTER (WHERE (CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') END) IS NULL) AS unparseable_sls_due_dt,
        count(*) FILTER (WHERE sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0) AS non_positive_amounts,
        count(*) FILTER (WHERE sls_sales <> sls_quantity * sls_price) AS sales_mismatch,
        count(*) FILTER (WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt OR sls_ship_dt > sls_due_dt) AS order_chronology
    FROM crm_sales_details),
erp_cust_az12_checks AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE cid IS NULL) AS null_cid,
        count(*) FILTER (WHERE bdate IS NULL) AS null_bdate,
        count(*) FILTER (WHERE gen IS NULL) AS null_gen,
        count(*) FILTER (WHERE cid IS NOT NULL AND NOT (starts_with(upper(rtrim(cid)), 'NASA') OR starts_with(upper(rtrim(cid)), 'AW'))) AS prefix_cid,
        count(*) FILTER (WHERE bdate > DATE '2025-07-01') AS future_birthdate
    FROM erp_cust_az12),
erp_loc_a101_checks AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE cid IS NULL) AS null_cid,
        count(*) FILTER (WHERE cntry IS NULL) AS null_cntry,
        count(*) FILTER (WHERE cid IS NOT NULL AND NOT starts_with(upper(rtrim(cid)), 'AW')) AS prefix_cid
    FROM erp_loc_a101),
erp_px_cat_g1v2_checks AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE id IS NULL) AS null_id,
        count(*) FILTER (WHERE cat IS NULL) AS null_cat,
        count(*) FILTER (WHERE subcat IS NULL) AS null_subcat,
        count(*) FILTER (WHERE maintenance IS NULL) AS null_maintenance
    FROM erp_px_cat_g1v2)
SELECT table_name, dimension, check_name, CAST(rows_checked AS BIGINT) AS rows_checked, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_id' AS check_name, n AS rows_checked, null_cst_id AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_key' AS check_name, n AS rows_checked, null_cst_key AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_firstname' AS check_name, n AS rows_checked, null_cst_firstname AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_lastname' AS check_name, n AS rows_checked, null_cst_lastname AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_marital_status' AS check_name, n AS rows_checked, null_cst_marital_status AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_gndr' AS check_name, n AS rows_checked, null_cst_gndr AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'completeness' AS dimension, 'null_cst_create_date' AS check_name, n AS rows_checked, null_cst_create_date AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'validity' AS dimension, 'untrimmed_cst_firstname' AS check_name, n AS rows_checked, untrimmed_cst_firstname AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'validity' AS dimension, 'untrimmed_cst_lastname' AS check_name, n AS rows_checked, untrimmed_cst_lastname AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'validity' AS dimension, 'domain_cst_marital_status' AS check_name, n AS rows_checked, domain_cst_marital_status AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info' AS table_name, 'validity' AS dimension, 'domain_cst_gndr' AS check_name, n AS rows_checked, domain_cst_gndr AS violations FROM crm_cust_info_checks
UNION ALL SELECT 'crm_cust_info', 'uniqueness', 'duplicate_rows', (SELECT count(*) FROM crm_cust_info), (SELECT count(*) FROM crm_cust_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info))
UNION ALL SELECT 'crm_cust_info', 'uniqueness', 'duplicate_key', (SELECT count(*) FROM crm_cust_info), (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1))
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_id' AS check_name, n AS rows_checked, null_prd_id AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_key' AS check_name, n AS rows_checked, null_prd_key AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_nm' AS check_name, n AS rows_checked, null_prd_nm AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_cost' AS check_name, n AS rows_checked, null_prd_cost AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_line' AS check_name, n AS rows_checked, null_prd_line AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_start_dt' AS check_name, n AS rows_checked, null_prd_start_dt AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'completeness' AS dimension, 'null_prd_end_dt' AS check_name, n AS rows_checked, null_prd_end_dt AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'validity' AS dimension, 'untrimmed_prd_nm' AS check_name, n AS rows_checked, untrimmed_prd_nm AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info' AS table_name, 'consistency' AS dimension, 'version_chronology' AS check_name, n AS rows_checked, version_chronology AS violations FROM crm_prd_info_checks
UNION ALL SELECT 'crm_prd_info', 'uniqueness', 'duplicate_rows', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM crm_prd_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info))
UNION ALL SELECT 'crm_prd_info', 'uniqueness', 'duplicate_key', (SELECT count(*) FROM crm_prd_info), (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM crm_prd_info WHERE prd_id IS NOT NULL GROUP BY prd_id HAVING count(*) > 1))
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_ord_num' AS check_name, n AS rows_checked, null_sls_ord_num AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_prd_key' AS check_name, n AS rows_checked, null_sls_prd_key AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_cust_id' AS check_name, n AS rows_checked, null_sls_cust_id AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_order_dt' AS check_name, n AS rows_checked, null_sls_order_dt AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_ship_dt' AS check_name, n AS rows_checked, null_sls_ship_dt AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_due_dt' AS check_name, n AS rows_checked, null_sls_due_dt AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_sales' AS check_name, n AS rows_checked, null_sls_sales AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_quantity' AS check_name, n AS rows_checked, null_sls_quantity AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'completeness' AS dimension, 'null_sls_price' AS check_name, n AS rows_checked, null_sls_price AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'validity' AS dimension, 'prefix_sls_ord_num' AS check_name, n AS rows_checked, prefix_sls_ord_num AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'validity' AS dimension, 'unparseable_sls_order_dt' AS check_name, n AS rows_checked, unparseable_sls_order_dt AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'validity' AS dimension, 'unparseable_sls_ship_dt' AS check_name, n AS rows_checked, unparseable_sls_ship_dt AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'validity' AS dimension, 'unparseable_sls_due_dt' AS check_name, n AS rows_checked, unparseable_sls_due_dt AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'accuracy' AS dimension, 'non_positive_amounts' AS check_name, n AS rows_checked, non_positive_amounts AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'consistency' AS dimension, 'sales_mismatch' AS check_name, n AS rows_checked, sales_mismatch AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details' AS table_name, 'consistency' AS dimension, 'order_chronology' AS check_name, n AS rows_checked, order_chronology AS violations FROM crm_sales_details_checks
UNION ALL SELECT 'crm_sales_details', 'uniqueness', 'duplicate_rows', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM crm_sales_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details))
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'completeness' AS dimension, 'null_cid' AS check_name, n AS rows_checked, null_cid AS violations FROM erp_cust_az12_checks
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'completeness' AS dimension, 'null_bdate' AS check_name, n AS rows_checked, null_bdate AS violations FROM erp_cust_az12_checks
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'completeness' AS dimension, 'null_gen' AS check_name, n AS rows_checked, null_gen AS violations FROM erp_cust_az12_checks
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'validity' AS dimension, 'prefix_cid' AS check_name, n AS rows_checked, prefix_cid AS violations FROM erp_cust_az12_checks
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'accuracy' AS dimension, 'future_birthdate' AS check_name, n AS rows_checked, future_birthdate AS violations FROM erp_cust_az12_checks
UNION ALL SELECT 'erp_cust_az12', 'uniqueness', 'duplicate_rows', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM erp_cust_az12) - (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_az12))
UNION ALL SELECT 'erp_cust_az12', 'uniqueness', 'duplicate_key', (SELECT count(*) FROM erp_cust_az12), (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM erp_cust_az12 WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1))
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'completeness' AS dimension, 'null_cid' AS check_name, n AS rows_checked, null_cid AS violations FROM erp_loc_a101_checks
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'completeness' AS dimension, 'null_cntry' AS check_name, n AS rows_checked, null_cntry AS violations FROM erp_loc_a101_checks
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'validity' AS dimension, 'prefix_cid' AS check_name, n AS rows_checked, prefix_cid AS violations FROM erp_loc_a101_checks
UNION ALL SELECT 'erp_loc_a101', 'uniqueness', 'duplicate_rows', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM erp_loc_a101) - (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_loc_a101))
UNION ALL SELECT 'erp_loc_a101', 'uniqueness', 'duplicate_key', (SELECT count(*) FROM erp_loc_a101), (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM erp_loc_a101 WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1))
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'completeness' AS dimension, 'null_id' AS check_name, n AS rows_checked, null_id AS violations FROM erp_px_cat_g1v2_checks
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'completeness' AS dimension, 'null_cat' AS check_name, n AS rows_checked, null_cat AS violations FROM erp_px_cat_g1v2_checks
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'completeness' AS dimension, 'null_subcat' AS check_name, n AS rows_checked, null_subcat AS violations FROM erp_px_cat_g1v2_checks
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'completeness' AS dimension, 'null_maintenance' AS check_name, n AS rows_checked, null_maintenance AS violations FROM erp_px_cat_g1v2_checks
UNION ALL SELECT 'erp_px_cat_g1v2', 'uniqueness', 'duplicate_rows', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM erp_px_cat_g1v2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2))
UNION ALL SELECT 'erp_px_cat_g1v2', 'uniqueness', 'duplicate_key', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'crm_sales_details', 'integrity', 'orphan_customer', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL))
UNION ALL SELECT 'crm_sales_details', 'integrity', 'orphan_product', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM crm_sales_details WHERE sls_prd_key NOT IN (SELECT substr(prd_key, 7) FROM crm_prd_info WHERE prd_key IS NOT NULL))
)
