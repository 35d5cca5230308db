-- requires: star
SELECT min(order_date) AS first_order, max(order_date) AS last_order,
    CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS range_years_order
FROM fact_sales
