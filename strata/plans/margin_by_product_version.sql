-- requires: silver
WITH priced AS (
    SELECT s.sls_sales, s.sls_quantity, (
        SELECT v.prd_id FROM silver_products v
        WHERE v.prd_key = s.sls_prd_key AND s.sls_order_dt >= v.prd_start_dt AND s.sls_order_dt <= coalesce(v.prd_end_dt, DATE '9999-12-31')
        ORDER BY v.prd_start_dt DESC, v.prd_id DESC LIMIT 1) AS version
    FROM silver_sales s
)
SELECT v.prd_id AS product_id, v.prd_key AS product_number, v.prd_start_dt AS start_date, v.prd_end_dt AS end_date, v.prd_cost AS cost,
    count(*) AS order_lines, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
    CAST(sum(sls_quantity) * nullif(any_value(v.prd_cost), 0) AS BIGINT) AS total_cost,
    CAST(sum(sls_sales) - sum(sls_quantity) * nullif(any_value(v.prd_cost), 0) AS BIGINT) AS margin
FROM priced LEFT JOIN silver_products v ON v.prd_id = version GROUP BY 1, 2, 3, 4, 5
