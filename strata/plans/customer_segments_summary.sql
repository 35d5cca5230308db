-- requires: star
WITH bought AS (
    SELECT sum(sales_amount) AS sales, date_diff('month', min(order_date), max(order_date)) AS months
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key
)
SELECT if(months < 12, 'New', if(sales <= 5000, 'Regular', 'VIP')) AS segment_spending, count(*) AS total_customers
FROM bought GROUP BY 1 ORDER BY 2 DESC, 1
