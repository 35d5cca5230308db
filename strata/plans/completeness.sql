SELECT table_name, column_name, non_null / rows_ AS non_null_share FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, CAST(count(cst_id) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, CAST(count(cst_key) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, CAST(count(cst_firstname) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, CAST(count(cst_lastname) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, CAST(count(cst_marital_status) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, CAST(count(cst_gndr) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, CAST(count(cst_create_date) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, CAST(count(prd_id) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, CAST(count(prd_key) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, CAST(count(prd_nm) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, CAST(count(prd_cost) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, CAST(count(prd_line) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, CAST(count(prd_start_dt) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, CAST(count(prd_end_dt) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, CAST(count(sls_ord_num) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, CAST(count(sls_prd_key) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, CAST(count(sls_cust_id) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, CAST(count(sls_order_dt) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, CAST(count(sls_ship_dt) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, CAST(count(sls_due_dt) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, CAST(count(sls_sales) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, CAST(count(sls_quantity) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, CAST(count(sls_price) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM crm_sales_details
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, CAST(count(cid) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, CAST(count(bdate) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, CAST(count(gen) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, CAST(count(cid) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_loc_a101
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, CAST(count(cntry) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_loc_a101
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, CAST(count(id) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_px_cat_g1v2
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, CAST(count(cat) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_px_cat_g1v2
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, CAST(count(subcat) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_px_cat_g1v2
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, CAST(count(maintenance) AS DOUBLE) AS non_null, nullif(count(*), 0) AS rows_ FROM erp_px_cat_g1v2
)
