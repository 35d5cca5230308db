-- requires: star
WITH sold AS (
    SELECT product_key, max(order_date) AS last_order_date, CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS months,
        CAST(sum(sales_amount) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
        count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
        round(avg(sales_amount / nullif(quantity, 0)), 1) AS per_unit
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY product_key
)
SELECT product_key, product_name, category, subcategory, cost, orders AS total_orders, sales AS total_sales, units AS total_quantity,
    customers AS total_customers, months AS month_lifespan, last_order_date,
    if(sales < 20000, 'Low', if(sales < 50000, 'Mid', 'High')) AS product_performance,
    CAST(date_diff('month', last_order_date, DATE '2025-07-01') AS INTEGER) AS month_recency,
    round(sales / nullif(orders, 0), 1) AS avg_order_revenue, per_unit AS avg_sale_per_unit, round(sales / greatest(months, 1), 1) AS avg_monthly_revenue
FROM sold JOIN dim_products USING (product_key) WHERE cost > 0
