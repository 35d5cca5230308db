-- requires: star
WITH yearly AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2),
framed AS (
    SELECT *, CAST(trunc(avg(current_sales) OVER (PARTITION BY product_name)) AS BIGINT) AS avg_sales,
        CASE WHEN lag(order_year) OVER (PARTITION BY product_name ORDER BY order_year) = order_year - 1
            THEN lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) END AS py_sales
    FROM yearly)
SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
    CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' WHEN current_sales - avg_sales = 0 THEN 'Avg' END AS avg_change,
    py_sales, current_sales - py_sales AS diff_py,
    CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease'
         WHEN current_sales - py_sales = 0 THEN 'No Change' END AS py_change
FROM framed
ORDER BY product_name ASC NULLS FIRST, order_year
