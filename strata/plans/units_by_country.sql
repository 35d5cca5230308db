-- requires: star
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country
ORDER BY total_units_sold DESC NULLS LAST, c.country ASC NULLS FIRST
