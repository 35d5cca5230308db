-- The star schema as common table expressions over the silver ones.
dim_customers AS (
    SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, birthdate ASC NULLS FIRST,
                                       gender ASC NULLS FIRST, country ASC NULLS FIRST) AS customer_key, *
    FROM (
        SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
            c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
            CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
            d.bdate AS birthdate, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON c.cst_key = d.cid
        LEFT JOIN silver_locations l ON c.cst_key = l.cid)
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_id ASC NULLS FIRST) AS product_key,
        p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.prd_cat_id AS category_id,
        c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
        p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories c ON p.prd_cat_id = c.id
    WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
        s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
        s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
