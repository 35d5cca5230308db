-- requires: silver
WITH cells AS (
    SELECT 'crm_cust_info' AS t, c, 'text' AS k, v FROM (UNPIVOT (SELECT * EXCLUDE (cst_id, cst_create_date) FROM silver_customers) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'crm_cust_info', 'cst_id', 'number', CAST(cst_id AS VARCHAR) FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', 'cst_create_date', 'date', CAST(cst_create_date AS VARCHAR) FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', c, 'text', v FROM (UNPIVOT (SELECT prd_cat_id, prd_key, prd_nm, prd_line FROM silver_products) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'crm_prd_info', c, 'number', CAST(v AS VARCHAR) FROM (UNPIVOT (SELECT prd_id, CAST(prd_cost AS BIGINT) AS prd_cost FROM silver_products) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'crm_prd_info', c, 'date', CAST(v AS VARCHAR) FROM (UNPIVOT (SELECT prd_start_dt, prd_end_dt FROM silver_products) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'crm_sales_details', c, 'text', v FROM (UNPIVOT (SELECT sls_ord_num, sls_prd_key FROM silver_sales) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'crm_sales_details', c, 'number', CAST(v AS VARCHAR) FROM (UNPIVOT (SELECT sls_cust_id, CAST(sls_sales AS BIGINT) AS sls_sales,
        CAST(sls_quantity AS BIGINT) AS sls_quantity, CAST(sls_price AS BIGINT) AS sls_price FROM silver_sales) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'crm_sales_details', c, 'date', CAST(v AS VARCHAR) FROM (UNPIVOT (SELECT sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'erp_cust_az12', c, 'text', v FROM (UNPIVOT (SELECT cid, gen FROM silver_demographics) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'erp_cust_az12', 'bdate', 'date', CAST(bdate AS VARCHAR) FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', c, 'text', v FROM (UNPIVOT (SELECT * FROM silver_locations) ON * INTO NAME c VALUE v)
    UNION ALL SELECT 'erp_px_cat_g1v2', c, 'text', v FROM (UNPIVOT (SELECT * FROM silver_categories) ON * INTO NAME c VALUE v)
), held AS (SELECT t, c, k, v, count(*) AS n FROM cells WHERE v IS NOT NULL AND NOT (k = 'text' AND v = 'n/a') GROUP BY ALL),
sizes AS (SELECT t, c, count(*) AS n_values, sum(n) AS n_rows, max(n) = 1 AS single FROM held GROUP BY ALL)
SELECT a.t AS from_table, a.c AS from_column, b.t AS to_table, b.c AS to_column, x.n_values AS from_values, count(*) AS shared_values,
    CAST(x.n_rows AS BIGINT) AS from_rows, CAST(sum(a.n) AS BIGINT) AS shared_rows, y.single AS to_is_unique
FROM held a JOIN held b ON a.k = b.k AND a.v = b.v AND a.t <> b.t
JOIN sizes x ON x.t = a.t AND x.c = a.c JOIN sizes y ON y.t = b.t AND y.c = b.c
GROUP BY a.t, a.c, b.t, b.c, x.n_values, x.n_rows, y.single
