-- requires: star
SELECT measure_name, measure_value FROM (
    SELECT 1 AS pos, 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
    UNION ALL SELECT 2, 'Total Units Sold', CAST(sum(quantity) AS BIGINT) FROM fact_sales
    UNION ALL SELECT 3, 'Average Product Cost', CAST(sum(cost) // nullif(count(cost), 0) AS BIGINT) FROM dim_products
    UNION ALL SELECT 4, 'Total Orders', count(DISTINCT order_number) FROM fact_sales
    UNION ALL SELECT 5, 'Total Products Sold', count(DISTINCT product_key) FROM fact_sales
    UNION ALL SELECT 6, 'Total Customers', count(customer_key) FROM dim_customers
    UNION ALL SELECT 7, 'Total Purchasing Customers', count(DISTINCT customer_key) FROM fact_sales)
ORDER BY pos
