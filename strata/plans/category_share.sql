-- requires: star
WITH by_cat AS (
    SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.category)
SELECT category, total_sales,
    round(CAST(total_sales AS DOUBLE) * 100 / nullif((SELECT sum(total_sales) FROM by_cat), 0), 2) AS percentage_of_total
FROM by_cat
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
