SELECT * FROM (
    SELECT sls_ord_num, sls_prd_key, sls_order_dt,
        CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
        CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS ship_date,
        CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS due_date
    FROM crm_sales_details)
WHERE order_date IS NULL OR ship_date IS NULL OR due_date IS NULL
