-- requires: star
WITH bands(least, below, age_group) AS (
    VALUES (-10000, 20, 'Under 20'), (20, 30, '20-29'), (30, 40, '30-39'), (40, 50, '40-49'), (50, 10000, '50 or above')
), bought AS (
    SELECT customer_key, max(order_date) AS last_order_date, CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS months,
        CAST(sum(sales_amount) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
        count(DISTINCT order_number) AS orders, count(DISTINCT product_key) AS products
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key
), people AS (
    SELECT customer_key AS k, first_name, last_name, CAST(date_diff('year', birthdate, DATE '2025-07-01') AS INTEGER) AS age FROM dim_customers
)
SELECT customer_key, concat(first_name, ' ', last_name) AS customer_name, age, coalesce(age_group, 'n/a') AS age_group,
    months AS month_lifespan, sales AS total_sales, if(months < 12, 'New', if(sales <= 5000, 'Regular', 'VIP')) AS segment_spending,
    orders AS total_orders, units AS total_quantity, products AS total_products, last_order_date,
    CAST(date_diff('month', last_order_date, DATE '2025-07-01') AS INTEGER) AS month_recency,
    round(sales / nullif(orders, 0), 1) AS avg_order_value, round(sales / greatest(months, 1), 1) AS avg_monthly_spend
FROM bought LEFT JOIN people ON k = customer_key LEFT JOIN bands ON age >= least AND age < below
