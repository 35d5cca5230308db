-- The six silver tables as common table expressions over the raw tables,
-- without the load timestamp.  Snapshot date 2025-07-01.
silver_customers AS (
    SELECT cst_id, cst_key,
        CASE WHEN trim(cst_firstname) IS NULL OR trim(cst_firstname) = '' THEN 'n/a'
             ELSE upper(substr(trim(cst_firstname), 1, 1)) || lower(substr(trim(cst_firstname), 2)) END AS cst_firstname,
        CASE WHEN trim(cst_lastname) IS NULL OR trim(cst_lastname) = '' THEN 'n/a'
             ELSE upper(substr(trim(cst_lastname), 1, 1)) || lower(substr(trim(cst_lastname), 2)) END AS cst_lastname,
        CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
        CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
        cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL)
    WHERE rn = 1
),
silver_products AS (
    SELECT prd_id,
        substr(prd_key, 1, 5) AS prd_cat_id,
        substr(prd_key, 7) AS prd_key,
        prd_nm,
        CAST(trunc(coalesce(prd_cost, 0)) AS INTEGER) AS prd_cost,
        CASE upper(trim(prd_line)) WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'M' THEN 'Mountain'
             WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
        prd_start_dt,
        CASE WHEN prd_start_dt IS NOT NULL THEN
            lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1
        END AS prd_end_dt
    FROM crm_prd_info
),
silver_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
        CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
        CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
        CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
        CAST(trunc(CASE WHEN sls_price IS NOT NULL AND sls_quantity IS NOT NULL
                         AND (sls_sales IS NULL OR sls_sales <> sls_quantity * abs(sls_price))
                        THEN sls_quantity * abs(sls_price) ELSE abs(sls_sales) END) AS INTEGER) AS sls_sales,
        sls_quantity,
        CAST(trunc(CASE WHEN sls_price IS NOT NULL THEN abs(sls_price)
                        WHEN sls_quantity IS NOT NULL AND sls_quantity <> 0 THEN sls_sales / sls_quantity END) AS INTEGER) AS sls_price
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT right(cid, 10) AS cid,
        CASE WHEN bdate <= DATE '2025-07-01' THEN bdate END AS bdate,
        CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
        CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
             WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
             WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
             ELSE trim(cntry) END AS cntry
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT replace(id, '_', '-') AS id, trim(cat) AS cat, trim(subcat) AS subcat, trim(maintenance) AS maintenance
    FROM erp_px_cat_g1v2
)
