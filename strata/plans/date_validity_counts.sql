WITH parsed AS (
    SELECT
        CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END AS o,
        CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') END AS s,
        CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') END AS d
    FROM crm_sales_details)
SELECT 'sls_order_dt' AS column_name, count(*) AS total_rows, count(o) AS valid_dates FROM parsed
UNION ALL SELECT 'sls_ship_dt', count(*), count(s) FROM parsed
UNION ALL SELECT 'sls_due_dt', count(*), count(d) FROM parsed
