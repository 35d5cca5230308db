-- requires: star
WITH totals AS (
    SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.product_name),
ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS BIGINT) AS ranking_products FROM totals)
SELECT * FROM ranked WHERE ranking_products <= 5
ORDER BY ranking_products, product_name ASC NULLS FIRST
