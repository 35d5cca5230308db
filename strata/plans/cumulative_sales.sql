-- requires: star
WITH monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month, total_sales,
    CAST(sum(total_sales) OVER (PARTITION BY year(order_month) ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales,
    round(avg_price, 2) AS avg_price,
    round(avg(avg_price) OVER (PARTITION BY year(order_month) ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS moving_average_price
FROM monthly
ORDER BY order_month
