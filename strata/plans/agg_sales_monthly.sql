-- requires: star
SELECT grouping(m) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
    m AS order_month, country, category, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers, count(DISTINCT product_key) AS total_products
FROM (SELECT date_trunc('month', order_date)::DATE AS m, country, category, sales_amount, quantity, order_number, f.customer_key, f.product_key
      FROM fact_sales f LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products p ON f.product_key = p.product_key)
GROUP BY CUBE (m, country, category)
